WITH points AS (
    SELECT sku_id, observed_at, observed_at::DATE AS price_date, arg_max(cn_lowest, seq) AS price
    FROM observations
    WHERE cn_lowest > 0
    GROUP BY ALL
)
SELECT sku_id, price_date, arg_min(price, observed_at) AS open_price, max(price) AS high_price, min(price) AS low_price,
    arg_max(price, observed_at) AS close_price, count(*) AS points,
    coalesce(sum(price * stood) / sum(stood), max(price)) AS weighted_price
FROM (SELECT *, epoch(lead(observed_at) OVER (PARTITION BY sku_id, price_date ORDER BY observed_at) - observed_at)
    AS stood FROM points)
GROUP BY sku_id, price_date
