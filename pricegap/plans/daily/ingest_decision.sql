-- uses: dated_exports
-- What the morning's ingest does with the newest export.
SELECT file_name, file_date,
    CASE WHEN wanted IN ('load', 'reload') AND NOT loadable THEN 'refused' ELSE wanted END AS action
FROM (
    SELECT *, CASE WHEN stored = 0 THEN 'load' WHEN kept_rows = 0 THEN 'unchecked'
        WHEN abs(kept_rows - stored) <= least(10, kept_rows / 100) THEN 'accept' ELSE 'reload' END AS wanted
    FROM (SELECT *, (SELECT count(*) FROM variants v WHERE v.file_name = e.file_name) AS stored FROM dated_exports e
        WHERE is_newest)
)
