-- uses: offer_records
SELECT fetched_at::DATE AS fetch_date, count(*) AS searched, count(DISTINCT upper(rtrim(p.style_id, ' '))) AS styles,
    count(*) FILTER (found) AS found_count, count(*) FILTER (in_stock) AS in_stock_count,
    count(*) FILTER (NOT found) AS marker_count, count(*) FILTER (found IS NULL) AS error_count
FROM search_pages p LEFT JOIN offer_records USING (lookup_id)
GROUP BY fetch_date
