SELECT sku_id, spu_id, size_spec, avg_30_day, cn_lowest, est_payout, total_sales, file_name
FROM (FROM variant_snapshots WHERE load_date > DATE '2025-03-25' UNION ALL BY NAME FROM variants)
QUALIFY rank() OVER (ORDER BY load_date NULLS LAST) = 1
    AND coalesce(try_strptime(file_name, 'Export item search results%Y%m%d.xlsx') <= DATE '2025-03-25', true)
