SELECT pick_id, margin,
    (sign(margin * est_payout::HUGEINT) * ((2000 * abs(margin) + payout) // (2 * payout))) / 10 AS margin_pct,
    cn_margin,
    (sign(cn_margin * cn_lowest::HUGEINT) * ((2000 * abs(cn_margin) + lowest) // (2 * lowest))) / 10 AS cn_margin_pct,
    format('offer({}) < cn_lowest({}) * 0.85 = {} (15% fee)', offer_price, cn_lowest, threshold) AS pick_reason
FROM (
    SELECT *, offer_price - est_payout AS margin, offer_price - cn_lowest AS cn_margin,
        abs(nullif(est_payout, 0))::HUGEINT AS payout, abs(nullif(cn_lowest, 0))::HUGEINT AS lowest,
        round(cn_lowest * 0.85)::BIGINT AS threshold
    FROM pick_log
)
