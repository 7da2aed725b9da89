-- uses: ingest_decision, ingested_catalog
-- The styles that are due on the day of that export.
SELECT DISTINCT upper(style_id) AS style_key
FROM ingested_catalog
WHERE upper(rtrim(primary_cat, ' ')) = 'SHOES' AND regexp_full_match(style_id, '[A-Za-z0-9-]+')
    AND upper(style_id) NOT IN (
        SELECT upper(rtrim(style_id, ' ')) FROM offer_log
            WHERE updated_at::DATE = (SELECT file_date FROM ingest_decision)
    )
GROUP BY upper(style_id), upper(rtrim(brand, ' ')), upper(rtrim(item_name, ' '))
HAVING max(total_sales) > 30
