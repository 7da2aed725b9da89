SELECT snap_date, (row_number() OVER (ORDER BY snap_date DESC))::INT AS position, count(*) AS pick_count,
    count(DISTINCT snapshot_at) AS run_count
FROM (SELECT snapshot_at, snapshot_at::DATE AS snap_date FROM pick_log)
GROUP BY snap_date
