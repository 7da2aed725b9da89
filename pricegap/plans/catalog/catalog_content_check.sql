-- uses: export_clean, products_dedup
WITH product_rows AS (
    SELECT true AS is_expected, * FROM products_dedup UNION ALL BY NAME SELECT false AS is_expected, * FROM products
), variant_rows AS (
    SELECT true AS is_expected, * FROM export_clean WHERE sku_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, sku_id ORDER BY row_no) = 1
    UNION ALL BY NAME SELECT false AS is_expected, * FROM variants
), contents AS (
    SELECT file_name, 'product' AS entity, spu_id AS entity_id, is_expected,
        ['style_id', 'item_name', 'brand', 'primary_cat', 'spu_image'] AS names,
        [style_id, item_name, brand, primary_cat, spu_image] AS content
    FROM product_rows
    UNION ALL
    SELECT file_name, 'variant', sku_id, is_expected,
        ['spu_id', 'size_spec', 'sku_image', 'listing_status', 'avg_30_day', 'cn_lowest', 'est_payout', 'total_sales'],
        [spu_id::VARCHAR, size_spec, sku_image]
            || [listing_status, avg_30_day, cn_lowest, est_payout, total_sales]::VARCHAR[]
    FROM variant_rows
), pairs AS (
    SELECT file_name, entity, entity_id, names,
        any_value(content) FILTER (is_expected) AS wanted, any_value(content) FILTER (NOT is_expected) AS found
    FROM contents
    WHERE file_name IN (SELECT file_name FROM variants INTERSECT SELECT file_name FROM export_rows)
    GROUP BY ALL
)
SELECT file_name, entity, entity_id,
    CASE WHEN found IS NULL THEN 'missing' WHEN wanted IS NULL THEN 'surplus' ELSE 'changed' END AS kind,
    list_filter(names, lambda name, place: kind = 'changed' AND wanted[place] IS DISTINCT FROM found[place])
        AS changed_columns
FROM pairs
WHERE wanted IS DISTINCT FROM found
