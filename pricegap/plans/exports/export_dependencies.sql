-- uses: export_clean
WITH cells AS (
    FROM (
        SELECT file_name, row_number() OVER () AS line, COLUMNS(* EXCLUDE (file_name, row_no))::VARCHAR
        FROM export_clean
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (file_name, line))))
), parts AS (
    SELECT file_name, a.name AS one, b.name AS other, c.name AS dependent, a.value AS x, b.value AS y, count(*) AS size
    FROM cells a JOIN cells b USING (file_name, line) JOIN cells c USING (file_name, line)
    WHERE a.name <= b.name AND c.name NOT IN (a.name, b.name)
    GROUP BY file_name, one, other, dependent, x, y, c.value
), holding AS (
    SELECT file_name, one, other, dependent, sum(size)::BIGINT AS row_count, count(*) AS group_count,
        count(*) FILTER (size > largest) AS violating_groups, sum(size - largest)::BIGINT AS violating_rows
    FROM (SELECT * EXCLUDE (size), sum(size) AS size, max(size) AS largest FROM parts GROUP BY ALL)
    GROUP BY ALL
    HAVING 20 * violating_rows <= row_count
)
SELECT file_name, IF(one = other, one, one || ',' || other) AS determinant, dependent, row_count, group_count,
    violating_groups, violating_rows
FROM holding found
WHERE one = other OR NOT EXISTS (
    FROM holding alone
    WHERE (alone.file_name, alone.dependent, alone.one) = (found.file_name, found.dependent, alone.other)
        AND alone.one IN (found.one, found.other)
)
