-- uses: screened_rows
SELECT file_name, dimension, label, count(*) AS row_count,
    (row_number() OVER (PARTITION BY file_name, dimension ORDER BY count(*) DESC, label))::INT AS position
FROM (
    SELECT file_name, unnest(['brand', 'primary_cat']) AS dimension, unnest([brand, primary_cat]) AS label
    FROM screened_rows
    WHERE rule_1 AND rule_2
)
WHERE label IS NOT NULL
GROUP BY file_name, dimension, label
