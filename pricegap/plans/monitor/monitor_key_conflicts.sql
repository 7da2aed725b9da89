WITH cycles AS (
    SELECT spu_id, size_kr, observed_at,
        count(DISTINCT concat_ws('|', coalesce(cn_lowest, 0), coalesce(offer_price, 0), in_stock)) AS states
    FROM observations
    GROUP BY ALL
)
SELECT spu_id, size_kr, count(DISTINCT observed_at) AS cycle_count,
    count(DISTINCT observed_at) FILTER (states > 1) AS conflict_cycles, max(states) AS max_states,
    count(DISTINCT sku_id) AS variant_count, count(DISTINCT goods_no) AS listing_count
FROM observations JOIN cycles USING (spu_id, size_kr, observed_at)
GROUP BY spu_id, size_kr
HAVING max_states > 1
