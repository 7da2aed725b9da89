-- uses: market_intersection, latest_price_state
WITH observed AS (
    SELECT * REPLACE (coalesce(cn_lowest, 0) AS cn_lowest, coalesce(offer_price, 0) AS offer_price)
    FROM market_intersection
    QUALIFY sku_id = min(sku_id) OVER (PARTITION BY spu_id, size_kr)
), saved AS (
    SELECT spu_id, size_kr, coalesce(cn_lowest, 0) AS prev_cn_lowest, coalesce(offer_price, 0) AS prev_offer_price,
        in_stock AS prev_in_stock
    FROM latest_price_state
)
SELECT spu_id, size_kr, CASE WHEN prev_cn_lowest IS NULL THEN 'seed' ELSE 'change' END AS kind, sku_id, goods_no,
    cn_lowest, offer_price, in_stock, prev_cn_lowest, prev_offer_price, prev_in_stock
FROM observed LEFT JOIN saved USING (spu_id, size_kr)
WHERE kind = 'seed' OR cn_lowest <> prev_cn_lowest OR offer_price <> prev_offer_price
    OR in_stock IS DISTINCT FROM prev_in_stock
