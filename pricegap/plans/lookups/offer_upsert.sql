-- uses: looked_up_styles, current_offers
SELECT style_key, coalesce(found, false) AS found, brand, offer_link, product_name, goods_no, price, original_price,
    discount_rate, coalesce(in_stock, false) AS in_stock, checked_at AS updated_at
FROM looked_up_styles LEFT JOIN current_offers USING (style_key)
