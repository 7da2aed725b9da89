WITH RECURSIVE styled AS (
    SELECT spu_id, nullif(nullif(upper(rtrim(style_id, ' ')), ''), 'NONE') AS style FROM products
), listed AS (
    SELECT DISTINCT upper(rtrim(style_id, ' ')) AS style,
        goods_no FROM offer_log WHERE goods_no <> '' AND style NOT IN ('', 'NONE')
), reached (style, other) AS (
    SELECT style, style FROM styled
    UNION
    SELECT reached.style, b.style FROM reached JOIN listed a ON a.style = reached.other JOIN listed b USING (goods_no)
)
SELECT p.spu_id, coalesce(min(member.spu_id), p.spu_id) AS group_id, greatest(count(member.spu_id), 1) AS group_size,
    count(DISTINCT member.style) AS style_count
FROM styled p LEFT JOIN reached USING (style) LEFT JOIN styled member ON member.style = reached.other
GROUP BY p.spu_id
