-- uses: dashboard_feed_export
SELECT search_name, snap_date, spu_id, style_id, brand, size_kr,
    left(coalesce(nullif(offer_name, ''), item_name), 50) AS display_name, offer_price, cn_lowest,
    count(*) OVER (PARTITION BY search_name) AS match_count
FROM (
    SELECT 'latest' AS search_name, * FROM dashboard_feed_export QUALIFY snap_date = max(snap_date) OVER ()
    UNION ALL
    SELECT 'brand_text', * FROM dashboard_feed_export
    WHERE brand = 'Zorvane' AND (style_id ILIKE '%runner%' OR item_name ILIKE '%runner%')
    UNION ALL
    SELECT 'text', * FROM dashboard_feed_export WHERE style_id LIKE '%0-0%' OR item_name LIKE '%0-0%'
)
