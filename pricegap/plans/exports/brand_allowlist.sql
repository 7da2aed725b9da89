WITH lines AS (
    SELECT file_name, row_no, spu_id, sku_id, brand,
        upper(regexp_replace(brand, '^[\t\n\v\f\r\x{85}\p{Z}]+|[\t\n\v\f\r\x{85}\p{Z}]+$', '', 'g')) AS brand_key
    FROM export_rows
), wanted AS (
    SELECT upper(unnest(['zorvane', 'KELVORN KIDS', 'Fenwyra', 'osker', 'Osker Ridge', 'évrillon', 'Nowhere Made']))
        AS name
)
SELECT * FROM lines WHERE brand_key IN (
    SELECT first(brand_key ORDER BY brand_key <> name, brand_key)
    FROM wanted JOIN (SELECT DISTINCT brand_key FROM lines) ON contains(brand_key, name)
    GROUP BY name
)
