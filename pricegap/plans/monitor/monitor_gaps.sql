SELECT spu_id, size_kr, observed_at AS last_seen_at,
    lead(observed_at) OVER (PARTITION BY spu_id, size_kr ORDER BY observed_at) AS seen_again_at
FROM (SELECT DISTINCT spu_id, size_kr, observed_at FROM observations)
QUALIFY coalesce(seen_again_at, max(observed_at) OVER ()) > observed_at + INTERVAL 2 HOUR
