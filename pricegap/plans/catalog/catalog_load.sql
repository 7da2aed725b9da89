-- uses: dated_exports, export_clean, products_dedup
SELECT sku_id, spu_id, p.style_id, p.item_name, p.brand, p.primary_cat, size_spec, sku_image, listing_status,
    avg_30_day, cn_lowest, est_payout, total_sales, file_name
FROM export_clean JOIN products_dedup p USING (file_name, spu_id) JOIN dated_exports USING (file_name)
WHERE is_newest AND loadable
UNION ALL
SELECT sku_id, spu_id, style_id, item_name, brand, primary_cat, size_spec, sku_image, listing_status,
    avg_30_day, cn_lowest, est_payout, total_sales, v.file_name
FROM variants v LEFT JOIN products USING (spu_id)
WHERE NOT EXISTS (FROM dated_exports WHERE is_newest AND loadable)
