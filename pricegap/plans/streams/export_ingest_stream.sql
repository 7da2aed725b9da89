-- uses: export_clean
SELECT r.file_name, count(*) AS rows_read, count(c.row_no) AS rows_kept, count(c.cn_lowest) AS priced_rows,
    coalesce(sum(c.cn_lowest), 0)::BIGINT AS cn_lowest_sum, coalesce(sum(c.total_sales), 0)::BIGINT AS total_sales_sum
FROM export_rows r LEFT JOIN export_clean c ON r.file_name = c.file_name AND r.row_no = c.row_no
GROUP BY r.file_name
