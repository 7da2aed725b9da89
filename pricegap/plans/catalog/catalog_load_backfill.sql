-- uses: dated_exports, export_clean
SELECT file_name, sku_id, spu_id, avg_30_day, cn_lowest, est_payout, total_sales, archived_on
FROM export_clean JOIN (
    SELECT file_name, lead(file_date) OVER (ORDER BY file_date) AS archived_on FROM dated_exports WHERE loadable
) USING (file_name)
