WITH bodies AS (
    SELECT visit_id, goods_no,
        list_filter(options_json, lambda body: json_valid(body))[1] AS options_body,
        list_filter(inventory_json, lambda body: json_valid(body))[1] AS inventory_body
    FROM option_payloads
), lists AS (
    SELECT visit_id, goods_no,
        CASE WHEN (options_body ->> '$.meta.result') = 'SUCCESS'
            THEN json_extract(options_body, '$.data.optionItems[*]') END AS items,
        CASE WHEN (inventory_body ->> '$.meta.result') = 'SUCCESS'
            THEN json_extract(inventory_body, '$.data[*]') END AS entries
    FROM bodies
), choices AS (
    SELECT visit_id, goods_no, place, json_extract(item, '$.no')::VARCHAR AS id,
        item ->> '$.optionValues[0].name' AS size
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists)
), stock AS (
    SELECT visit_id, json_extract(entry, '$.productVariantId')::VARCHAR AS id,
        arg_max(json_exists(entry, '$.outOfStock') AND coalesce((entry ->> '$.outOfStock') = 'false', true), place)
            AS available
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists)
    GROUP BY ALL
)
SELECT visit_id, (row_number() OVER (PARTITION BY visit_id ORDER BY place))::INT AS position, goods_no, size, available
FROM choices LEFT JOIN stock USING (visit_id, id)
WHERE size <> ''
    AND visit_id NOT IN (SELECT visit_id FROM choices WHERE id IS NULL)
    AND visit_id NOT IN (SELECT visit_id FROM stock WHERE id IS NULL)
