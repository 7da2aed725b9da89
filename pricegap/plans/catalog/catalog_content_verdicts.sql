-- uses: catalog_content_check
SELECT file_name, count(*) FILTER (entity = 'product') AS differing_products,
    count(*) FILTER (entity = 'variant') AS differing_variants, IF(count(entity) > 0, 'reload', 'accept') AS action
FROM (SELECT file_name FROM variants INTERSECT SELECT file_name FROM export_rows)
LEFT JOIN catalog_content_check USING (file_name)
GROUP BY file_name
