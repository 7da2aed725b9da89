-- uses: listing_match, stock_summary
SELECT p.lookup_id, p.style_id, m.lookup_id IS NOT NULL AS found, brand, offer_link, product_name, m.goods_no,
    price, original_price, discount_rate, coalesce(available_count + sold_out_count + unknown_count, 0) AS size_count,
    coalesce(in_stock, false) AS in_stock, p.fetched_at AS updated_at
FROM search_pages p
LEFT JOIN listing_match m ON m.lookup_id = p.lookup_id AND NOT regexp_matches(html, '검색 ?결과가 없습니다')
LEFT JOIN option_payloads v ON v.goods_no = m.goods_no
    AND v.fetched_at BETWEEN p.fetched_at AND p.fetched_at + INTERVAL 10 MINUTE
LEFT JOIN stock_summary s ON s.visit_id = v.visit_id
WHERE html IS NOT NULL
    AND (m.lookup_id IS NULL OR (price IS NOT NULL AND original_price IS NOT NULL AND discount_rate IS NOT NULL))
QUALIFY row_number() OVER (PARTITION BY p.lookup_id ORDER BY v.fetched_at, v.visit_id) = 1
