SELECT spu_id, size_kr, seq, snapshot_at, goods_no, cn_lowest, offer_price, in_stock
FROM price_history
WHERE size_kr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY spu_id, size_kr ORDER BY snapshot_at DESC, seq DESC) = 1
