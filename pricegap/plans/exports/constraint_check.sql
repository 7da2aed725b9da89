-- uses: screened_rows
SELECT file_name, result.*,
    result.violations > 0 AND result.column_name IN ('spu_id', 'sku_id', 'listing_status') AS blocks_load
FROM (
    SELECT file_name, unnest([
        ('unique', 'sku_id', count(sku_id) FILTER (kept) - count(DISTINCT sku_id) FILTER (kept)),
        ('not_null', 'spu_id', count(*) FILTER (kept AND spu_id IS NULL)),
        ('not_null', 'sku_id', count(*) FILTER (kept AND sku_id IS NULL)),
        ('not_null', 'listing_status', count(*) FILTER (kept AND listing_status IS NULL)),
        ('not_null', 'style_id', count(*) FILTER (kept AND style_id IS NULL)),
        ('not_null', 'item_name', count(*) FILTER (kept AND item_name IS NULL)),
        ('not_null', 'brand', count(*) FILTER (kept AND brand IS NULL)),
        ('not_null', 'primary_cat', count(*) FILTER (kept AND primary_cat IS NULL)),
        ('max_length', 'style_id', count(*) FILTER (kept AND length(style_id) > 50)),
        ('max_length', 'brand', count(*) FILTER (kept AND length(brand) > 100)),
        ('max_length', 'primary_cat', count(*) FILTER (kept AND length(primary_cat) > 100)),
        ('max_length', 'item_name', count(*) FILTER (kept AND length(item_name) > 500)),
        ('max_length', 'size_spec', count(*) FILTER (kept AND length(size_spec) > 500)),
        ('max_length', 'spu_image', count(*) FILTER (kept AND length(spu_image) > 500)),
        ('max_length', 'sku_image', count(*) FILTER (kept AND length(sku_image) > 500))
    ]::STRUCT(rule VARCHAR, column_name VARCHAR, violations BIGINT)[]) AS result
    FROM screened_rows
    GROUP BY file_name
)
