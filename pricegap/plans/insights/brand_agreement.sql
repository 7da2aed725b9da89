-- uses: current_offers
WITH pairs AS (
    SELECT products.brand AS own_spelling, current_offers.brand AS retail_spelling,
        strip_accents(lower(rtrim(products.brand, ' '))) AS own,
        nullif(strip_accents(lower(rtrim(current_offers.brand, ' '))), '') AS retail
    FROM products JOIN current_offers ON upper(rtrim(products.style_id, ' ')) = style_key
    WHERE own <> ''
), brands AS (
    SELECT name,
        coalesce(min(own_spelling) FILTER (own = name), min(retail_spelling)) AS brand,
        count(*) FILTER (own = name) AS offered_products,
        count(*) FILTER (own = name AND retail = name) AS agreeing,
        count(*) FILTER (own = name AND retail <> name) AS disagreeing,
        count(*) FILTER (own <> name) AS foreign_products
    FROM (SELECT *, unnest(list_distinct([own, retail])) AS name FROM pairs)
    GROUP BY name
)
SELECT brand, (row_number() OVER (ORDER BY name COLLATE en))::INT AS position, * EXCLUDE (name, brand)
FROM brands
