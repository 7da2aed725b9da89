SELECT upper(style_id) AS style_key, min(brand) AS brand, min(item_name) AS item_name,
    max(total_sales) AS max_sales, min(cn_lowest) AS min_cn_lowest
FROM products JOIN variants USING (spu_id)
WHERE upper(rtrim(primary_cat, ' ')) = 'SHOES' AND regexp_full_match(style_id, '[A-Za-z0-9-]+')
    AND upper(style_id) NOT IN (
        SELECT upper(rtrim(style_id, ' ')) FROM offer_log
            WHERE updated_at::DATE = (SELECT max(updated_at)::DATE FROM offer_log)
    )
GROUP BY upper(style_id), upper(rtrim(brand, ' ')), upper(rtrim(item_name, ' '))
HAVING max(total_sales) > 30
