WITH accepted AS (
    SELECT * REPLACE (coalesce(cn_lowest, 0) AS cn_lowest, coalesce(offer_price, 0) AS offer_price)
    FROM (SELECT DISTINCT * FROM observations)
    QUALIFY coalesce(observed_at > max(observed_at) OVER (
        PARTITION BY spu_id, size_kr ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT seq, spu_id, size_kr, observed_at, CASE WHEN row_number() OVER history = 1 THEN 'seed' ELSE 'change' END AS kind,
    cn_lowest, offer_price, in_stock, lag(cn_lowest) OVER history AS prev_cn_lowest,
    lag(offer_price) OVER history AS prev_offer_price, lag(in_stock) OVER history AS prev_in_stock
FROM accepted
WINDOW history AS (PARTITION BY spu_id, size_kr ORDER BY seq)
QUALIFY kind = 'seed' OR cn_lowest <> prev_cn_lowest OR offer_price <> prev_offer_price
    OR in_stock IS DISTINCT FROM prev_in_stock
