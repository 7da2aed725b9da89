-- uses: screened_rows, export_clean
WITH files AS (
    SELECT *, lag(file_date) OVER (ORDER BY file_date) AS prev_date,
        lag(file_name) OVER (ORDER BY file_date) AS prev_name
    FROM (SELECT DISTINCT file_name, file_date FROM screened_rows WHERE file_date IS NOT NULL)
    QUALIFY prev_date IS NOT NULL
), lines AS (
    SELECT * FROM export_clean
    WHERE sku_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, sku_id ORDER BY row_no) = 1
), newer AS (
    SELECT file_date, prev_date, lines.* FROM files JOIN lines USING (file_name)
), older AS (
    SELECT file_date, prev_date, lines.* FROM files JOIN lines ON lines.file_name = prev_name
)
SELECT file_date AS load_date, sku_id, prev_date,
    CASE WHEN o.row_no IS NULL THEN 'added' WHEN n.row_no IS NULL THEN 'removed' ELSE 'changed' END AS kind,
    n.cn_lowest, n.est_payout, n.total_sales,
    o.cn_lowest AS prev_cn_lowest, o.est_payout AS prev_est_payout, o.total_sales AS prev_total_sales
FROM newer n FULL JOIN older o USING (file_date, prev_date, sku_id)
WHERE o.row_no IS NULL OR n.row_no IS NULL OR n.cn_lowest IS DISTINCT FROM o.cn_lowest
    OR n.est_payout IS DISTINCT FROM o.est_payout OR n.total_sales IS DISTINCT FROM o.total_sales
