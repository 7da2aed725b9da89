SELECT sku_id, load_date, layout, spu_id, size_spec, size_kr, size_apparel, cn_lowest
FROM (SELECT *, 'old' AS layout FROM variant_snapshots UNION ALL BY NAME SELECT *, 'new' AS layout FROM variants)
