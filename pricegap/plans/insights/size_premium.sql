SELECT coalesce(upper(rtrim(brand, ' ')), '') AS brand_key, size_kr, count(*) AS variant_count,
    count(DISTINCT spu_id) AS product_count, median(ratio) AS median_ratio
FROM (
    SELECT *, cn_lowest / median(cn_lowest) OVER (PARTITION BY spu_id) AS ratio
    FROM variants JOIN products USING (spu_id)
    WHERE cn_lowest > 0 AND rtrim(size_kr, ' ') <> '' AND upper(rtrim(primary_cat, ' ')) = 'SHOES'
)
GROUP BY ALL
