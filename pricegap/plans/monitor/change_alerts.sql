-- uses: compared_cycles
SELECT spu_id, size_kr, observed_at, concat(
    brand, ' ', style_id, ' (', size_kr, ')',
    CASE WHEN cn_lowest <> prev_cn_lowest THEN format(' | market {:,}→{:,}', prev_cn_lowest, cn_lowest) END,
    CASE WHEN offer_price <> prev_offer_price THEN format(' | retail {:,}→{:,}', prev_offer_price, offer_price) END,
    CASE WHEN in_stock IS DISTINCT FROM prev_in_stock
        THEN ' | stock ' || if(prev_in_stock, 'Y', 'N') || '→' || if(in_stock, 'Y', 'N') END) AS message
FROM compared_cycles
WHERE kind = 'change'
    AND (cn_lowest <> prev_cn_lowest OR offer_price <> prev_offer_price OR in_stock IS DISTINCT FROM prev_in_stock)
