-- uses: screened_rows
SELECT file_name, CASE WHEN variants_loaded = 0 THEN 0 ELSE stored_products END AS products_loaded, variants_loaded,
    expected_rows, abs(expected_rows - variants_loaded) AS difference,
    100 * difference / nullif(expected_rows, 0) AS difference_pct,
    CASE WHEN variants_loaded = 0 THEN 'load' WHEN expected_rows = 0 THEN 'unchecked'
        WHEN difference <= 10 AND difference_pct <= 1 THEN 'accept' ELSE 'reload' END AS action
FROM (
    SELECT file_name, count(*) FILTER (rule_1 AND rule_2 AND rule_3) AS expected_rows,
        (SELECT count(*) FROM products p WHERE p.file_name = r.file_name) AS stored_products,
        (SELECT count(*) FROM variants v WHERE v.file_name = r.file_name) AS variants_loaded
    FROM screened_rows r
    GROUP BY file_name
)
