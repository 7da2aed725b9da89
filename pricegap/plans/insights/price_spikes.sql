SELECT s.sku_id, s.load_date, s.cn_lowest, count(*) AS points, median(earlier.cn_lowest) AS baseline,
    s.cn_lowest / baseline AS ratio
FROM variant_snapshots s JOIN variant_snapshots earlier
    ON earlier.sku_id = s.sku_id AND s.load_date - earlier.load_date BETWEEN 1 AND 7
WHERE s.cn_lowest > 0 AND earlier.cn_lowest > 0
GROUP BY s.sku_id, s.load_date, s.cn_lowest
HAVING points >= 3 AND (ratio >= 2 OR ratio <= 0.5)
