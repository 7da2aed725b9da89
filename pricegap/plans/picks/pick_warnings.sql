-- uses: offered_variants, picks_size_in_stock, stale_offers, current_offers
SELECT sku_id, v.spu_id, v.size_kr, v.goods_no, cn_margin, concat_ws(',',
    CASE WHEN size_status <> 'available' THEN 'size_not_in_stock' END,
    CASE WHEN style_key IN (SELECT style_key FROM stale_offers) THEN 'stale_offer' END,
    CASE WHEN rtrim(v.goods_no, ' ') <> ''
        AND EXISTS (FROM current_offers o WHERE o.goods_no = v.goods_no AND o.style_key <> v.style_key)
        THEN 'shared_listing' END,
    CASE WHEN avg_30_day > 0 AND v.offer_price * 100 >= avg_30_day * 85 THEN 'loses_at_average_price' END) AS warnings
FROM offered_variants v JOIN picks_size_in_stock USING (sku_id)
