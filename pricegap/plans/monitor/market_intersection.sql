-- uses: offered_variants
SELECT sku_id, spu_id, style_id, brand, item_name, size_kr, cn_lowest, est_payout, goods_no, offer_price, in_stock
FROM offered_variants
WHERE rtrim(goods_no, ' ') <> ''
