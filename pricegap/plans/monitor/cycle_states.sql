-- The one observation that stands for each product, size and cycle.
SELECT * REPLACE (coalesce(cn_lowest, 0) AS cn_lowest, coalesce(offer_price, 0) AS offer_price)
FROM observations
QUALIFY row_number() OVER (PARTITION BY spu_id, size_kr, observed_at ORDER BY sku_id, seq DESC) = 1
