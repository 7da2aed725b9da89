-- uses: search_cards_extract
SELECT lookup_id, style_id, position,
    regexp_replace(title, '^[\t\n\v\f\r\x{85}\p{Z}]+|[\t\n\v\f\r\x{85}\p{Z}]+$', '', 'g') AS product_name,
    coalesce(href, '') AS offer_link, nullif(regexp_extract(href, '/products/([0-9]+)', 1), '') AS goods_no, brand,
    numbers[1] AS price, numbers[2] AS original_price, numbers[3] AS discount_rate
FROM (
    SELECT *, replace(coalesce(alt, ''), '[무료반품] ', '') AS title,
        list_transform([price, original_price, discount_rate], lambda raw: TRY_CAST(regexp_extract(
            coalesce(nullif(raw, ''), '0'), '^[\t\n\v\f\r\x{85}\p{Z}]*([+-]?[0-9]+)[\t\n\v\f\r\x{85}\p{Z}]*$', 1
        ) AS BIGINT)) AS numbers
    FROM search_cards_extract
    WHERE position <= 5
)
WHERE contains(upper(product_name), upper(style_id))
    OR contains(lower(translate(product_name, '-_', '')), lower(translate(style_id, '-_', '')))
QUALIFY position = min(position) OVER (PARTITION BY lookup_id)
