-- uses: screened_rows
SELECT file_name, step, ['has_average', 'sales_bucket', 'category', 'spec_prefix'][step] AS rule,
    remaining[step] AS rows_before, remaining[step + 1] AS rows_after, rows_before - rows_after AS rows_removed,
    100 * (remaining[1] - rows_after) / remaining[1] AS removed_pct
FROM (
    SELECT file_name, unnest([1, 2, 3, 4]) AS step,
        [count(*), count(*) FILTER (rule_1), count(*) FILTER (rule_1 AND rule_2),
            count(*) FILTER (rule_1 AND rule_2 AND rule_3), count(*) FILTER (kept)] AS remaining
    FROM screened_rows
    GROUP BY file_name
)
