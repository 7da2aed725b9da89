SELECT *, sign(price - prev_price) * ((2000 * abs(price - prev_price) + prev_price) // (2 * prev_price)) / 10
    AS change_pct
FROM (
    SELECT goods_no, seq, updated_at,
        lag(price) OVER (PARTITION BY goods_no ORDER BY updated_at, seq) AS prev_price, price
    FROM offer_log
    WHERE found AND rtrim(goods_no, ' ') <> '' AND price > 0
)
WHERE price <> prev_price
