SELECT sku_id, observed_at::DATE AS alert_date, min(observed_at) AS first_seen_at, max(observed_at) AS last_seen_at,
    min(offer_price - o.cn_lowest) AS best_cn_margin, total_sales
FROM observations o LEFT JOIN variants USING (sku_id)
WHERE in_stock AND offer_price > 0 AND offer_price * 100 < o.cn_lowest * 85
GROUP BY ALL
