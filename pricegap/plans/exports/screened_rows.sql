-- Every export line with its file's date and the outcome of each cleaning rule.
SELECT *, rule_1 AND rule_2 AND rule_3 AND rule_4 AS kept
FROM (
    SELECT *,
        try_strptime(regexp_extract(file_name, '^Export item search results([0-9]{8})\.xlsx$', 1), '%Y%m%d')::DATE
            AS file_date,
        avg_30_day IS NOT NULL AS rule_1,
        coalesce(regexp_full_match(total_sales, '[\t\n\v\f\r\x{85}\p{Z}]*[0-9,]+\+[\t\n\v\f\r\x{85}\p{Z}]*'), false)
            AS rule_2,
        primary_cat IS DISTINCT FROM 'Underwear' AS rule_3,
        coalesce(NOT regexp_matches(size_spec, '^[\t\n\v\f\r\x{85}\p{Z}]*A/'), true) AS rule_4
    FROM export_rows
)
