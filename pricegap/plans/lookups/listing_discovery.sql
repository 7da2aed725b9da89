-- uses: search_cards_extract
WITH styles AS (
    SELECT DISTINCT upper(rtrim(style_id, ' ')) AS style_key
    FROM products
    WHERE regexp_full_match(style_key, '[A-Z0-9-]+') AND regexp_matches(style_key, '[^-]') AND style_key <> 'NONE'
), listings AS (
    SELECT lookup_id, position, fetched_at, upper(rtrim(search_pages.style_id, ' ')) AS searched,
        regexp_replace(
            replace(coalesce(alt, ''), '[무료반품] ', ''),
            '^[\t\n\v\f\r\x{85}\p{Z}]+|[\t\n\v\f\r\x{85}\p{Z}]+$', '', 'g'
        ) AS product_name,
        regexp_extract(href, '/products/([0-9]+)', 1) AS goods_no,
        TRY_CAST(regexp_extract(
            coalesce(nullif(price, ''), '0'), '^[\t\n\v\f\r\x{85}\p{Z}]*([+-]?[0-9]+)[\t\n\v\f\r\x{85}\p{Z}]*$', 1
        ) AS BIGINT) AS amount
    FROM search_cards_extract JOIN search_pages USING (lookup_id)
    WHERE goods_no <> ''
)
SELECT style_key, goods_no, count(*) OVER found AS card_count, bool_or(searched = style_key) OVER found AS own_search,
    product_name, amount AS price, fetched_at AS seen_at
FROM styles JOIN listings ON contains(upper(product_name), style_key)
    OR contains(lower(translate(product_name, '-_', '')), lower(translate(style_key, '-_', '')))
WINDOW found AS (PARTITION BY style_key, goods_no)
QUALIFY row_number() OVER (PARTITION BY style_key, goods_no ORDER BY fetched_at DESC, lookup_id DESC, position) = 1
