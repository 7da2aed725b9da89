-- uses: dated_exports, products_dedup
WITH pending AS (
    SELECT file_name, file_date, lead(file_date) OVER (ORDER BY file_date) AS next_date
    FROM dated_exports
    WHERE loadable AND NOT EXISTS (
        FROM products p
        WHERE try_strptime(regexp_extract(p.file_name, '^Export item search results([0-9]{8})\.xlsx$', 1), '%Y%m%d')
            > file_date
    )
)
SELECT spu_id, load_date, style_id, item_name, brand, primary_cat, spu_image, file_name
FROM (
    SELECT *, (SELECT min(file_date) FROM pending) AS load_date, false AS by_rerun FROM products
    UNION ALL BY NAME
    SELECT *, coalesce(next_date, file_date) AS load_date, next_date IS NULL AS by_rerun
    FROM products_dedup JOIN pending USING (file_name)
)
WHERE load_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY spu_id, load_date ORDER BY by_rerun) = 1
