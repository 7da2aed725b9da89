-- uses: market_intersection
SELECT spu_id, size_kr, style_id, brand, item_name, goods_no, coalesce(cn_lowest, 0) AS cn_lowest,
    coalesce(est_payout, 0) AS est_payout, 0::BIGINT AS avg_30_day, 0::BIGINT AS total_sales,
    coalesce(offer_price, 0) AS offer_price, in_stock
FROM market_intersection ANTI JOIN price_history USING (spu_id, size_kr)
QUALIFY sku_id = min(sku_id) OVER (PARTITION BY spu_id, size_kr)
