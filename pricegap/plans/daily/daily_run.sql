-- uses: ingest_decision, ingested_catalog, ingested_lookups, current_offers
WITH offers AS (
    SELECT * FROM (SELECT *, false AS is_new FROM current_offers UNION ALL BY NAME SELECT *,
        true AS is_new FROM ingested_lookups)
    WHERE found
    QUALIFY row_number() OVER (PARTITION BY style_key ORDER BY updated_at DESC, is_new DESC) = 1
)
SELECT sku_id, spu_id, c.style_id, c.brand, item_name, size_kr, cn_lowest, est_payout, price AS offer_price, goods_no,
    product_name AS offer_name, price - est_payout AS margin, price - cn_lowest AS cn_margin,
    -((2000 * (cn_lowest - price) + cn_lowest) // (2 * cn_lowest)) / 10 AS cn_margin_pct,
    (SELECT file_date FROM ingest_decision) AS snap_date
FROM ingested_catalog c JOIN offers ON style_key = upper(rtrim(c.style_id, ' '))
WHERE rtrim(size_kr, ' ') <> '' AND in_stock AND price > 0 AND price * 100 < cn_lowest * 85
