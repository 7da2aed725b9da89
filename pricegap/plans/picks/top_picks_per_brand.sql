-- uses: pick_run
SELECT coalesce(upper(rtrim(brand, ' ')), '') AS brand_key,
    (row_number() OVER (PARTITION BY brand_key ORDER BY cn_margin, sku_id))::INT AS position,
    spu_id, sku_id, size_kr, offer_price, cn_lowest, cn_margin, picked_variants
FROM (
    SELECT *, count(*) OVER (PARTITION BY spu_id) AS picked_variants
    FROM pick_run
    QUALIFY row_number() OVER (PARTITION BY spu_id ORDER BY cn_margin, sku_id) = 1
)
QUALIFY position <= 10
