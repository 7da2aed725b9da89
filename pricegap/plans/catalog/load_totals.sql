SELECT (row_number() OVER (ORDER BY load_date DESC))::INT AS position, load_date, snapshot_rows,
    (SELECT count(*) FROM products) AS product_count, (SELECT count(*) FROM variants) AS variant_count,
    (SELECT count(DISTINCT load_date) FROM variant_snapshots) AS snapshot_dates
FROM (
    SELECT load_date, count(*) AS snapshot_rows FROM variant_snapshots GROUP BY load_date
    UNION ALL
    SELECT NULL, 0 WHERE NOT EXISTS (FROM variant_snapshots)
)
QUALIFY position <= 5
