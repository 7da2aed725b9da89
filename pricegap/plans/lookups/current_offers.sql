-- Each style's latest found row.
SELECT upper(rtrim(style_id, ' ')) AS style_key, *
FROM offer_log
WHERE found
QUALIFY row_number() OVER (PARTITION BY style_key ORDER BY updated_at DESC, seq DESC) = 1
