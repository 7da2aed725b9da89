-- uses: export_clean
SELECT file_name, spu_id, row_no, style_id, item_name, brand, primary_cat, spu_image,
    count(*) OVER (PARTITION BY file_name, spu_id) AS line_count
FROM export_clean
WHERE spu_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name, spu_id ORDER BY row_no) = 1
