-- uses: offered_variants
SELECT ratio_pct, count(sku_id) AS pick_count, count(DISTINCT spu_id) AS product_count,
    coalesce(sum(offer_price - cn_lowest), 0)::BIGINT AS cn_margin_sum
FROM (SELECT unnest([70, 75, 80, 85, 90, 95, 100]) AS ratio_pct)
LEFT JOIN offered_variants ON in_stock AND offer_price > 0 AND offer_price * 100 < cn_lowest * ratio_pct
GROUP BY ratio_pct
