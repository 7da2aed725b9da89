-- uses: dashboard_feed_export
SELECT '2025-04-02 13:05:00' AS published_at, (SELECT count(*) FROM dashboard_feed_export) AS feed_rows,
    count(DISTINCT snapshot_at::DATE) AS date_count, count(*) AS pick_count, max(snapshot_at)::DATE AS latest_snap_date
FROM pick_log
