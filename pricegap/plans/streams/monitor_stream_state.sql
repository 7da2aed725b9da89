SELECT spu_id, size_kr, observed_at, coalesce(cn_lowest, 0) AS cn_lowest, coalesce(offer_price, 0) AS offer_price,
    in_stock
FROM observations
QUALIFY row_number() OVER (PARTITION BY spu_id, size_kr ORDER BY observed_at DESC, seq) = 1
