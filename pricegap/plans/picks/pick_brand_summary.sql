SELECT min(brand) AS brand, count(*) AS pick_count,
    (sign(sum(tenths)) * ((2 * abs(sum(tenths)) + count(tenths)) // (2 * count(tenths)))) / 10 AS avg_cn_margin_pct,
    (sign(sum(offer_price)) * ((2 * abs(sum(offer_price)) + count(offer_price)) // (2 * count(offer_price))))::BIGINT
        AS avg_offer_price,
    (sign(sum(cn_lowest)) * ((2 * abs(sum(cn_lowest)) + count(cn_lowest)) // (2 * count(cn_lowest))))::BIGINT
        AS avg_cn_lowest
FROM (
    SELECT *,
        sign(offer_price - cn_lowest) * sign(cn_lowest)
            * ((2000 * abs(offer_price - cn_lowest)::HUGEINT + abs(cn_lowest)) // (2 * abs(nullif(cn_lowest, 0))))
            AS tenths
    FROM pick_log
    WHERE snapshot_at >= (SELECT max(snapshot_at) - INTERVAL 10 MINUTE FROM pick_log)
)
GROUP BY upper(rtrim(brand, ' '))
