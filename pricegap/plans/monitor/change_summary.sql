-- uses: compared_cycles
SELECT observed_at, count(*) AS checked, count(*) FILTER (kind = 'seed') AS seeded,
    count(*) FILTER (kind = 'change' AND (
        cn_lowest <> prev_cn_lowest OR offer_price <> prev_offer_price OR in_stock IS DISTINCT FROM prev_in_stock
    )) AS changed,
    count(*) FILTER (cn_lowest <> prev_cn_lowest) AS cn_changes,
    count(*) FILTER (offer_price <> prev_offer_price) AS price_changes,
    count(*) FILTER (kind = 'change' AND in_stock IS DISTINCT FROM prev_in_stock) AS stock_changes
FROM compared_cycles
GROUP BY observed_at
