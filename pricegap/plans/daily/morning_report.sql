-- uses: ingest_decision, ingested_catalog, cleaning_funnel
WITH cleaning AS (
    SELECT file_name, max(rows_before) AS rows_read, list(rows_removed ORDER BY step) AS removed
    FROM cleaning_funnel
    GROUP BY file_name
), outcome AS (
    SELECT count(*) AS variant_count, count(found_kr) AS kr_set, count(found_apparel) AS apparel_set,
        count(apparel) - count(size_apparel) AS apparel_cleared,
        count(*) FILTER (size_kr IS NULL AND size_apparel IS NULL) AS unsized
    FROM ingested_catalog
)
SELECT file_name, action, rows_read, removed[1] AS removed_has_average, removed[2] AS removed_sales_bucket,
    removed[3] AS removed_category, removed[4] AS removed_spec_prefix,
    CASE WHEN action IN ('load', 'reload') THEN (
        SELECT count(*) FROM variants
        WHERE sku_id NOT IN (SELECT sku_id FROM variant_snapshots WHERE load_date = file_date)
    ) WHEN action <> 'refused' THEN 0 END AS variants_archived,
    CASE WHEN action IN ('load', 'reload') THEN (SELECT count(*) FROM products) WHEN action <> 'refused' THEN 0 END
        AS products_archived,
    outcome.*
FROM ingest_decision JOIN cleaning USING (file_name) LEFT JOIN outcome ON action <> 'refused'
