WITH existing AS (SELECT * FROM variant_snapshots WHERE load_date = DATE '2025-03-28')
SELECT sku_id, load_date, spu_id, size_spec, avg_30_day, cn_lowest, est_payout, total_sales, file_name, false AS added
FROM existing
UNION ALL
SELECT sku_id, DATE '2025-03-28', spu_id, size_spec, avg_30_day, cn_lowest, est_payout, total_sales, file_name, true
FROM variants ANTI JOIN existing USING (sku_id)
