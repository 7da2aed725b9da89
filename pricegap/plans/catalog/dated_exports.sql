-- uses: screened_rows
-- The well-named exports: how many lines each keeps, and whether it can be loaded.
SELECT file_name, file_date, count(*) FILTER (kept) AS kept_rows,
    kept_rows = count(DISTINCT sku_id) FILTER (kept AND spu_id IS NOT NULL AND listing_status IS NOT NULL) AS loadable,
    file_date = max(file_date) OVER () AS is_newest
FROM screened_rows
WHERE file_date IS NOT NULL
GROUP BY file_name, file_date
