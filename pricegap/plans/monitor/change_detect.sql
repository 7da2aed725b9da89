-- uses: cycle_states
SELECT spu_id, size_kr, observed_at, h.seq AS state_seq, o.cn_lowest <> coalesce(h.cn_lowest, 0) AS cn_changed,
    o.offer_price <> coalesce(h.offer_price, 0) AS price_changed,
    o.in_stock IS DISTINCT FROM h.in_stock AS stock_changed
FROM cycle_states o JOIN price_history h USING (spu_id, size_kr)
WHERE snapshot_at <= observed_at
QUALIFY row_number() OVER (PARTITION BY spu_id, size_kr, observed_at ORDER BY snapshot_at DESC, h.seq DESC) = 1
    AND (cn_changed OR price_changed OR stock_changed)
