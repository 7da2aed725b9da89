SELECT sku_id, spu_id, item_name, primary_cat, size_spec
FROM variants JOIN products USING (spu_id)
WHERE size_kr IS NULL AND size_apparel IS NULL
ORDER BY sku_id
LIMIT 5
