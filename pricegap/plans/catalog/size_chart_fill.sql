WITH shoes AS (
    SELECT sku_id, spu_id, size_kr AS stored_size, upper(rtrim(brand, ' ')) AS brand_key,
        regexp_extract(size_spec, '[Ee][Uu][\t\n\v\f\r\x{85}\p{Z}]+([0-9]+(\.[0-9]+)?)', 1) AS eu_size,
        regexp_extract(size_spec, '[Kk][Rr][\t\n\v\f\r\x{85}\p{Z}]+([0-9]+)', 1) AS spec_size
    FROM variants JOIN products USING (spu_id)
    WHERE upper(rtrim(primary_cat, ' ')) = 'SHOES' AND eu_size <> ''
), pools AS (
    SELECT lacking.sku_id, lacking.spu_id, lacking.eu_size, witness.spec_size AS size_kr,
        CASE WHEN witness.brand_key = lacking.brand_key THEN 1 WHEN witness.sku_id IS NOT NULL THEN 2 ELSE 3 END AS tier
    FROM shoes lacking LEFT JOIN shoes witness ON witness.eu_size = lacking.eu_size AND witness.spec_size <> ''
    WHERE lacking.spec_size = '' AND coalesce(rtrim(lacking.stored_size, ' '), '') = ''
    QUALIFY tier = min(tier) OVER (PARTITION BY lacking.sku_id)
)
SELECT sku_id, spu_id, eu_size, size_kr, ['brand', 'all', 'none'][tier] AS basis, count(size_kr) AS votes,
    (sum(count(size_kr)) OVER (PARTITION BY sku_id))::BIGINT AS pool_size
FROM pools
GROUP BY sku_id, spu_id, eu_size, size_kr, tier
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY votes DESC, size_kr) = 1
