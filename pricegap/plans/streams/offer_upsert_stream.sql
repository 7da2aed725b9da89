-- uses: looked_up_styles, current_offers
SELECT style_key, goods_no, price, coalesce(in_stock, false) AS in_stock, updated_at AS found_at, checked_at,
    lookup_count
FROM looked_up_styles LEFT JOIN current_offers USING (style_key)
