SELECT sku_id, spu_id, size_spec,
    coalesce(nullif(regexp_extract(size_spec, '[Kk][Rr][\t\n\v\f\r\x{85}\p{Z}]+([0-9]+)', 1), ''), size_kr) AS size_kr,
    CASE WHEN category IS DISTINCT FROM 'UNDERWEAR' AND upper(rtrim(apparel, ' ')) <> 'A'
        THEN apparel END AS size_apparel
FROM (
    SELECT *, upper(rtrim(primary_cat, ' ')) AS category,
        coalesce(CASE WHEN category IN ('APPAREL', 'WOMEN''S APPAREL', 'KIDS'' APPAREL')
            THEN nullif(regexp_extract(size_spec, 'SIZE[\t\n\v\f\r\x{85}\p{Z}]+([A-Z0-9]+)', 1), '') END, size_apparel)
                AS apparel
    FROM variants LEFT JOIN products USING (spu_id)
)
