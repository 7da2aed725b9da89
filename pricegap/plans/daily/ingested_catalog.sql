-- uses: ingest_decision, catalog_load
-- The catalog after that ingest, with its sizes extracted.
WITH standing AS (
    SELECT sku_id, spu_id, style_id, item_name, brand, primary_cat, cn_lowest, est_payout, total_sales,
        size_spec, size_kr, size_apparel
    FROM variants LEFT JOIN products USING (spu_id)
    WHERE (SELECT action IN ('accept', 'unchecked') FROM ingest_decision)
    UNION ALL BY NAME
    SELECT * FROM catalog_load WHERE (SELECT action IN ('load', 'reload') FROM ingest_decision)
)
SELECT sku_id, spu_id, style_id, item_name, brand, primary_cat, cn_lowest, est_payout, total_sales,
    found_kr, found_apparel, apparel, coalesce(found_kr, size_kr) AS size_kr,
    CASE WHEN category IS DISTINCT FROM 'UNDERWEAR' AND upper(rtrim(apparel, ' ')) <> 'A'
        THEN apparel END AS size_apparel
FROM (
    SELECT *, upper(rtrim(primary_cat, ' ')) AS category,
        nullif(regexp_extract(size_spec, '[Kk][Rr][\t\n\v\f\r\x{85}\p{Z}]+([0-9]+)', 1), '') AS found_kr,
        CASE WHEN category IN ('APPAREL', 'WOMEN''S APPAREL', 'KIDS'' APPAREL')
            THEN nullif(regexp_extract(size_spec, 'SIZE[\t\n\v\f\r\x{85}\p{Z}]+([A-Z0-9]+)', 1), '') END
            AS found_apparel,
        coalesce(found_apparel, size_apparel) AS apparel
    FROM standing
)
