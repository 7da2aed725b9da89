WITH pages AS (
    SELECT DISTINCT crawl_id, brand, page_num, CASE WHEN json_valid(body) THEN body END AS body FROM catalog_pages
), totals AS (
    SELECT crawl_id,
        CASE WHEN json_type(body, '$.data.total') IN ('BIGINT', 'UBIGINT') THEN (body ->> '$.data.total')::BIGINT
            ELSE 0 END AS total
    FROM pages
    WHERE page_num = 1 AND json_type(body) = 'OBJECT'
), lists AS (
    SELECT crawl_id, brand, page_num, json_extract(body, '$.data.merchantSpuDtoList[*]') AS items
    FROM pages JOIN totals USING (crawl_id)
    WHERE page_num BETWEEN 1 AND greatest(1, ceil(total / 20))
)
SELECT crawl_id, row_number() OVER (PARTITION BY crawl_id ORDER BY page_num, place) AS position, brand, page_num,
    CASE WHEN json_type(item, '$.spuId') IN ('BIGINT', 'UBIGINT') THEN (item ->> '$.spuId')::BIGINT END AS spu_id,
    CASE WHEN json_type(item) = 'OBJECT'
        THEN to_json(map_from_entries(list_sort(map_entries(item::MAP(VARCHAR, JSON)))))::VARCHAR
        ELSE item::VARCHAR END AS item
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists)
