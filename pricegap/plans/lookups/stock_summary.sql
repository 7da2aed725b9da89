-- uses: size_stock
SELECT visit_id, v.goods_no, coalesce(bool_or(available), false) AS in_stock,
    coalesce(array_to_string((list(size ORDER BY position) FILTER (available))[1:5], ','), '') AS first_sizes,
    (count(size) FILTER (available))::INT AS available_count,
    (count(size) FILTER (NOT available))::INT AS sold_out_count,
    (count(size) FILTER (available IS NULL))::INT AS unknown_count
FROM option_payloads v LEFT JOIN size_stock USING (visit_id)
GROUP BY visit_id, v.goods_no
