WITH marked AS (
    SELECT *, row_number() OVER history = 1 OR cn_lowest IS DISTINCT FROM lag(cn_lowest) OVER history
        OR est_payout IS DISTINCT FROM lag(est_payout) OVER history AS is_start
    FROM variant_snapshots
    WINDOW history AS (PARTITION BY sku_id ORDER BY load_date)
)
SELECT sku_id, min(load_date) AS valid_from,
    lead(min(load_date)) OVER (PARTITION BY sku_id ORDER BY version_no) AS valid_to,
    version_no, cn_lowest, est_payout, count(*) AS snapshot_count
FROM (SELECT *, (count(*) FILTER (is_start) OVER (PARTITION BY sku_id ORDER BY load_date))::INT AS version_no
    FROM marked)
GROUP BY sku_id, version_no, cn_lowest, est_payout
