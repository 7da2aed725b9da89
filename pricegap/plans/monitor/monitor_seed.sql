SELECT spu_id, size_kr, style_id, goods_no, coalesce(cn_lowest, 0) AS cn_lowest, coalesce(est_payout, 0) AS est_payout,
    coalesce(offer_price, 0) AS offer_price, in_stock, observed_at AS snapshot_at
FROM observations o ANTI JOIN price_history USING (spu_id, size_kr)
QUALIFY row_number() OVER (PARTITION BY spu_id, size_kr ORDER BY observed_at, sku_id, o.seq DESC) = 1
