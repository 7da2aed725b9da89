WITH numbered AS (
    SELECT *, snapshot_at::DATE AS day, dense_rank() OVER (ORDER BY snapshot_at::DATE) AS run_no FROM pick_log
)
SELECT spu_id, size_kr, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS run_days,
    min(offer_price - cn_lowest) AS best_cn_margin, max(day) = (SELECT max(day) FROM numbered) AS still_open
FROM (SELECT *, run_no - dense_rank() OVER (PARTITION BY spu_id, size_kr ORDER BY day) AS streak FROM numbered)
WHERE size_kr IS NOT NULL
GROUP BY spu_id, size_kr, streak
