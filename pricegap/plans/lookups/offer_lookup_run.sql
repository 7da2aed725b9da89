-- uses: offer_records, lookup_worklist
SELECT upper(rtrim(style_id, ' ')) AS style_key, * EXCLUDE (style_id)
FROM offer_records
WHERE updated_at::DATE = (SELECT max(updated_at)::DATE FROM offer_log)
    AND upper(rtrim(style_id, ' ')) IN (SELECT style_key FROM lookup_worklist)
QUALIFY row_number() OVER (PARTITION BY style_key ORDER BY updated_at, lookup_id) = 1
