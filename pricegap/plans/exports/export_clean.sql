-- uses: screened_rows
SELECT file_name, row_no, spu_id, sku_id, style_id, item_name, brand, primary_cat, spu_image, size_spec, sku_image,
    listing_status,
    TRY_CAST(regexp_extract(COLUMNS('^(avg_30_day|cn_lowest|est_payout|total_sales)$'),
        '^[\t\n\v\f\r\x{85}\p{Z}]*([+-]?[0-9]+)[\t\n\v\f\r\x{85}\p{Z}]*$', 1) AS BIGINT) AS '\1'
FROM (
    SELECT * REPLACE (
        replace(replace(avg_30_day, 'KRW', ''), ',', '') AS avg_30_day,
        replace(replace(cn_lowest, 'KRW', ''), ',', '') AS cn_lowest,
        replace(replace(est_payout, 'KRW', ''), ',', '') AS est_payout,
        replace(replace(total_sales, '+', ''), ',', '') AS total_sales)
    FROM screened_rows
    WHERE kept
)
