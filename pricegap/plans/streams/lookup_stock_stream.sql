-- uses: listing_match, stock_summary
SELECT lookup_id, v.visit_id, m.style_id, m.goods_no, price, v.fetched_at AS visited_at, available_count
FROM listing_match m JOIN search_pages p USING (lookup_id)
JOIN option_payloads v ON v.goods_no = m.goods_no
    AND v.fetched_at BETWEEN p.fetched_at AND p.fetched_at + INTERVAL 10 MINUTE
JOIN stock_summary s ON s.visit_id = v.visit_id
