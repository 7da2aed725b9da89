WITH picks AS (
    SELECT sku_id, load_date, cn_lowest, price, in_stock
    FROM variant_snapshots JOIN products p USING (spu_id)
    JOIN offer_log o ON upper(rtrim(o.style_id, ' ')) = upper(rtrim(p.style_id, ' ')) AND found
        AND updated_at < load_date
    QUALIFY row_number() OVER (PARTITION BY sku_id, load_date ORDER BY updated_at DESC, seq DESC) = 1
        AND in_stock AND price > 0 AND price * 100 < cn_lowest * 85
), sold AS (
    SELECT load_date, 0.85 * (
        SELECT arg_min(later.cn_lowest, later.load_date) FROM variant_snapshots later
        WHERE later.sku_id = picks.sku_id AND later.cn_lowest > 0 AND later.load_date >= picks.load_date + 7) - price
            AS profit
    FROM picks
)
SELECT load_date, count(*) AS pick_count, count(profit) AS settled, count(*) FILTER (profit > 0) AS winners,
    coalesce(sum(profit), 0)::DOUBLE AS total_profit
FROM sold
GROUP BY load_date
