SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY row_no))::INT AS position, row_no, spu_id, sku_id,
    style_id, item_name, brand, primary_cat, size_spec, avg_30_day, cn_lowest, est_payout, total_sales
FROM export_rows
QUALIFY position <= 3
