WITH uses AS (
    SELECT spu_id, nullif(upper(rtrim(style_id, ' ')), '') AS style, len(words) AS size, unnest(words) AS word
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(item_name), '[\p{L}\p{N}]+')) AS words FROM products)
)
SELECT a.spu_id AS spu_id_a, b.spu_id AS spu_id_b, count(*) / (a.size + b.size - count(*)) AS similarity,
    coalesce(a.style = b.style, false) AS same_style
FROM uses a JOIN uses b ON a.word = b.word AND a.spu_id < b.spu_id
GROUP BY a.spu_id, b.spu_id, a.size, b.size, a.style, b.style
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
