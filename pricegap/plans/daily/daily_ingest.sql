-- uses: ingest_decision, ingested_catalog, ingest_due_styles, ingested_lookups
SELECT file_name, action,
    CASE WHEN action IN ('load', 'reload') THEN (SELECT count(DISTINCT spu_id) FROM ingested_catalog)
        ELSE (SELECT count(*) FROM products) END AS product_count,
    (SELECT count(*) FROM ingested_catalog) AS variant_count,
    (SELECT count(size_kr) FROM ingested_catalog) AS kr_sized,
    (SELECT count(size_apparel) FROM ingested_catalog) AS apparel_sized,
    (SELECT count(*) FROM ingest_due_styles) AS styles_due,
    (SELECT count(*) FROM ingested_lookups WHERE found) AS found_count,
    (SELECT count(*) FROM ingested_lookups WHERE in_stock) AS in_stock_count,
    (SELECT count(*) FROM ingested_lookups WHERE NOT found) AS marker_count
FROM ingest_decision
WHERE action <> 'refused'
UNION ALL BY NAME
SELECT file_name, action FROM ingest_decision WHERE action = 'refused'
