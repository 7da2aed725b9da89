-- uses: ingest_decision, ingest_due_styles, offer_records
-- The records that the ingest appends to the offer log.
SELECT *
FROM offer_records JOIN ingest_due_styles ON style_key = upper(rtrim(style_id, ' '))
WHERE updated_at::DATE = (SELECT file_date FROM ingest_decision)
QUALIFY row_number() OVER (PARTITION BY style_key ORDER BY updated_at, lookup_id) = 1
