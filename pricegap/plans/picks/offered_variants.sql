-- uses: current_offers
-- The sized variants with their style's current offer, and whether each is a pick.
SELECT sku_id, spu_id, style_key, p.style_id, p.brand, item_name, size_kr, est_payout, cn_lowest, avg_30_day,
    total_sales,
    price AS offer_price, goods_no, sizes, in_stock,
    coalesce(in_stock AND price > 0 AND price::HUGEINT * 100 < cn_lowest::HUGEINT * 85, false) AS is_pick
FROM variants JOIN products p USING (spu_id) JOIN current_offers ON style_key = upper(rtrim(p.style_id, ' '))
WHERE rtrim(size_kr, ' ') <> ''
