SELECT 'variants.spu_id' AS relation, count(r.spu_id) AS checked_rows, count(r.spu_id) - count(t.spu_id) AS orphan_rows,
    count(DISTINCT r.spu_id) - count(DISTINCT t.spu_id) AS orphan_keys
FROM variants r LEFT JOIN (SELECT DISTINCT spu_id FROM products) t ON r.spu_id = t.spu_id
UNION ALL
SELECT 'pick_log.spu_id' AS relation, count(r.spu_id) AS checked_rows, count(r.spu_id) - count(t.spu_id) AS orphan_rows,
    count(DISTINCT r.spu_id) - count(DISTINCT t.spu_id) AS orphan_keys
FROM pick_log r LEFT JOIN (SELECT DISTINCT spu_id FROM products) t ON r.spu_id = t.spu_id
UNION ALL
SELECT 'price_history.spu_id' AS relation, count(r.spu_id) AS checked_rows,
    count(r.spu_id) - count(t.spu_id) AS orphan_rows,
    count(DISTINCT r.spu_id) - count(DISTINCT t.spu_id) AS orphan_keys
FROM price_history r LEFT JOIN (SELECT DISTINCT spu_id FROM products) t ON r.spu_id = t.spu_id
UNION ALL
SELECT 'variant_snapshots.sku_id' AS relation, count(r.sku_id) AS checked_rows,
    count(r.sku_id) - count(t.sku_id) AS orphan_rows,
    count(DISTINCT r.sku_id) - count(DISTINCT t.sku_id) AS orphan_keys
FROM variant_snapshots r LEFT JOIN (SELECT DISTINCT sku_id FROM variants) t ON r.sku_id = t.sku_id
UNION ALL
SELECT 'observations.sku_id' AS relation, count(r.sku_id) AS checked_rows,
    count(r.sku_id) - count(t.sku_id) AS orphan_rows,
    count(DISTINCT r.sku_id) - count(DISTINCT t.sku_id) AS orphan_keys
FROM observations r LEFT JOIN (SELECT DISTINCT sku_id FROM variants) t ON r.sku_id = t.sku_id
UNION ALL
SELECT 'pick_log.goods_no' AS relation, count(r.goods_no) AS checked_rows,
    count(r.goods_no) - count(t.goods_no) AS orphan_rows,
    count(DISTINCT r.goods_no) - count(DISTINCT t.goods_no) AS orphan_keys
FROM pick_log r LEFT JOIN (SELECT DISTINCT goods_no FROM offer_log) t ON r.goods_no = t.goods_no
