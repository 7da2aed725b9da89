-- uses: dashboard_feed_export
SELECT rank() OVER (ORDER BY upper(rtrim(brand, ' ')), upper(rtrim(style_id, ' ')), upper(rtrim(size_kr, ' ')))
    AS position,
    brand, style_id, size_kr, snap_date, spu_id, offer_name, offer_price, cn_lowest
FROM dashboard_feed_export
