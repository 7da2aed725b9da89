-- uses: offered_variants
SELECT sku_id, spu_id, style_id, brand, item_name, size_kr, est_payout, cn_lowest, avg_30_day, total_sales,
    offer_price, goods_no, margin,
    (sign(margin * est_payout::HUGEINT) * ((2000 * abs(margin) + payout) // (2 * payout))) / 10 AS margin_pct,
    cn_margin, -((2000 * abs(cn_margin) + cn_lowest) // (2 * cn_lowest)) / 10 AS cn_margin_pct
FROM (
    SELECT *, offer_price - est_payout AS margin, offer_price - cn_lowest AS cn_margin,
        abs(nullif(est_payout, 0)) AS payout
    FROM offered_variants
    WHERE is_pick
)
