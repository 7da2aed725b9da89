-- uses: compared_cycles
SELECT spu_id, size_kr, observed_at, seq, kind, cn_lowest, offer_price, in_stock, prev_cn_lowest, prev_offer_price,
    prev_in_stock
FROM compared_cycles
WHERE kind = 'seed' OR cn_lowest <> prev_cn_lowest OR offer_price <> prev_offer_price
    OR in_stock IS DISTINCT FROM prev_in_stock
