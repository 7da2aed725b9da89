-- uses: offered_variants
SELECT sku_id, spu_id, size_kr, goods_no, offer_price, offer_price - cn_lowest AS cn_margin,
    coalesce(['available', 'unknown', 'sold_out'][list_min([
        CASE WHEN entry.available THEN 1 WHEN entry.available IS NULL THEN 2 ELSE 3 END
        FOR entry IN sizes IF regexp_extract(entry.size, '^[0-9]+') = size_kr
    ])], 'not_offered') AS size_status
FROM offered_variants
WHERE is_pick
