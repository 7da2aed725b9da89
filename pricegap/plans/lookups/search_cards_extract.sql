-- Holds for pages as browsers save them: lower-case tags, double quotes, and the six usual escapes.
WITH links AS (
    SELECT lookup_id, style_id, list_filter(
        regexp_extract_all(html, '(?s)<a\s.*?</a>'),
        lambda link: regexp_matches(link, '^<a[^>]*\sclass\s*=\s*"([^"]*\s)?gtm-select-item[\s"]')) AS cards
    FROM search_pages
), cards AS (
    SELECT lookup_id, style_id, generate_subscripts(cards, 1)::INT AS position, unnest(cards) AS card FROM links
), fields AS (
    SELECT *, list_transform([
        regexp_extract_all(regexp_extract(card, '<img[^>]*>'), '\salt\s*=\s*"([^"]*)"', 1)[1],
        regexp_extract_all(card, '^<a[^>]*\shref\s*=\s*"([^"]*)"', 1)[1],
        regexp_extract_all(card, '^<a[^>]*\sdata-price\s*=\s*"([^"]*)"', 1)[1],
        regexp_extract_all(card, '^<a[^>]*\sdata-original-price\s*=\s*"([^"]*)"', 1)[1],
        regexp_extract_all(card, '^<a[^>]*\sdata-discount-rate\s*=\s*"([^"]*)"', 1)[1],
        regexp_extract_all(card, '^<a[^>]*\sdata-item-brand\s*=\s*"([^"]*)"', 1)[1],
        regexp_extract_all(card, '^<a[^>]*\sdata-item-id\s*=\s*"([^"]*)"', 1)[1]
    ], lambda raw: raw.replace('&nbsp;', chr(160)).replace('&quot;', '"').replace('&#x27;', '''')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')) AS texts
    FROM cards
)
SELECT lookup_id, position, style_id, texts[1] AS alt, texts[2] AS href, texts[3] AS price, texts[4] AS original_price,
    texts[5] AS discount_rate, texts[6] AS brand, texts[7] AS item_id
FROM fields
