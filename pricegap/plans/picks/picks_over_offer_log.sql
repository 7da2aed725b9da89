SELECT sku_id, seq AS offer_seq, spu_id, p.style_id, size_kr, goods_no, price AS offer_price, cn_lowest,
    price - cn_lowest AS cn_margin, updated_at
FROM variants JOIN products p USING (spu_id) JOIN offer_log o
    ON upper(rtrim(o.style_id, ' ')) = upper(rtrim(p.style_id, ' '))
WHERE rtrim(size_kr, ' ') <> '' AND in_stock AND price > 0 AND price * 100 < cn_lowest * 85
