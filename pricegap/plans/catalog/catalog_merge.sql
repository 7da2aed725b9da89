-- uses: dated_exports, export_clean
WITH incoming AS (
    SELECT * FROM export_clean JOIN dated_exports USING (file_name)
    WHERE sku_id IS NOT NULL AND spu_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY file_date DESC, row_no) = 1
), taken AS (
    SELECT i.sku_id, i.spu_id, i.size_spec, v.size_kr, i.avg_30_day, i.cn_lowest, i.est_payout, i.total_sales,
        i.file_name,
        CASE WHEN v.sku_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM incoming i LEFT JOIN variants v ON i.sku_id = v.sku_id
    WHERE coalesce(
        try_strptime(regexp_extract(v.file_name, '^Export item search results([0-9]{8})\.xlsx$', 1),
            '%Y%m%d')::DATE <= file_date,
        true)
)
SELECT * FROM taken
UNION ALL
SELECT sku_id, spu_id, size_spec, size_kr, avg_30_day, cn_lowest, est_payout, total_sales, file_name, 'kept'
FROM variants ANTI JOIN taken USING (sku_id)
