-- When and how often each style was looked up, found or not.
SELECT upper(rtrim(style_id, ' ')) AS style_key, max(updated_at) AS checked_at, count(*) AS lookup_count
FROM offer_log
GROUP BY style_key
