-- uses: cycle_states
-- Each cycle's state beside that of the cycle before.
SELECT *, CASE WHEN row_number() OVER history = 1 THEN 'seed' ELSE 'change' END AS kind,
    lag(cn_lowest) OVER history AS prev_cn_lowest, lag(offer_price) OVER history AS prev_offer_price,
    lag(in_stock) OVER history AS prev_in_stock
FROM cycle_states
WINDOW history AS (PARTITION BY spu_id, size_kr ORDER BY observed_at)
