SELECT min(brand) AS brand, (row_number() OVER (ORDER BY folded))::INT AS position,
    count(DISTINCT brand) AS spelling_count, count(spu_id) AS product_count,
    count(DISTINCT nullif(goods_no, '')) AS listing_count
FROM (
    SELECT *, strip_accents(upper(rtrim(brand, ' '))) AS folded
    FROM (SELECT brand, spu_id FROM products UNION ALL BY NAME SELECT brand, goods_no FROM offer_log WHERE found)
)
WHERE folded <> ''
GROUP BY folded
