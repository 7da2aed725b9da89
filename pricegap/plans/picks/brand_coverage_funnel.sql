-- uses: looked_up_styles, current_offers, pick_run
SELECT grouping(folded_brand) = 1 AS is_total, coalesce(folded_brand, '') AS brand_key, count(*) AS product_count,
    count(checked_at) AS looked_up, count(found) AS found_count, count(*) FILTER (in_stock) AS in_stock_count,
    count(*) FILTER (is_picked) AS picked
FROM (
    SELECT upper(rtrim(style_id, ' ')) AS style_key, coalesce(upper(rtrim(brand, ' ')), '') AS folded_brand,
        spu_id IN (SELECT spu_id FROM pick_run) AS is_picked
    FROM products
)
LEFT JOIN looked_up_styles USING (style_key) LEFT JOIN current_offers USING (style_key)
GROUP BY ROLLUP (folded_brand)
