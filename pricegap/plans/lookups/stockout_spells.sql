WITH checks AS (
    SELECT goods_no, entry.size AS size, seq, updated_at, bool_or(entry.available) AS available
    FROM (SELECT *, unnest(sizes) AS entry FROM offer_log WHERE goods_no IS NOT NULL)
    WHERE entry.size IS NOT NULL AND entry.available IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (available) OVER history AS restocks,
        min(updated_at) FILTER (available) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            AS restocked_at
    FROM checks
    WINDOW history AS (PARTITION BY goods_no, size ORDER BY updated_at, seq)
)
SELECT goods_no, size, first(seq ORDER BY updated_at, seq) AS start_seq, min(updated_at) AS sold_out_at, restocked_at,
    count(*) AS check_count
FROM runs
WHERE NOT available
GROUP BY goods_no, size, restocks, restocked_at
