SELECT total_sales AS label, (row_number() OVER (ORDER BY count(*) DESC, total_sales))::INT AS position,
    count(*) AS row_count,
    regexp_full_match(total_sales, '[\t\n\v\f\r\x{85}\p{Z}]*[0-9,]+\+[\t\n\v\f\r\x{85}\p{Z}]*') AS accepted
FROM export_rows
WHERE total_sales IS NOT NULL
GROUP BY total_sales
QUALIFY position <= 30
