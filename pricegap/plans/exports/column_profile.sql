WITH declared AS (
    SELECT column_name, (row_number() OVER ())::INT AS position,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE export_rows)
), counted AS (
    SELECT column_name, count(cell) AS filled, count(DISTINCT cell) AS different
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM export_rows) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY column_name
)
SELECT column_name, position, data_type, (SELECT count(*) FROM export_rows) AS row_count,
    (SELECT count(*) FROM export_rows) - coalesce(filled, 0) AS null_count, coalesce(filled, 0) AS non_null_count,
    CASE WHEN position <= 10 THEN coalesce(different, 0) END AS distinct_count
FROM declared LEFT JOIN counted USING (column_name)
