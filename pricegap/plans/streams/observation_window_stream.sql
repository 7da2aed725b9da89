SELECT time_bucket(INTERVAL 30 MINUTE, observed_at) - to_minutes(minutes_back) AS window_start,
    coalesce(upper(rtrim(brand, ' ')), '') AS brand_key, count(*) AS observation_count,
    count(*) FILTER (in_stock) AS in_stock_count,
    avg(offer_price - cn_lowest) FILTER (offer_price > 0 AND cn_lowest > 0) AS avg_cn_margin
FROM (SELECT *, unnest([0, 30, 60, 90]) AS minutes_back FROM (SELECT DISTINCT * FROM observations))
GROUP BY ALL
