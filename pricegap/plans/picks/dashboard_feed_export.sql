SELECT *, 'https://market.example/search?keyword=' || style_id AS market_link,
    'https://shop.example/products/' || goods_no AS offer_link
FROM (
    SELECT spu_id, style_id, coalesce(brand, '') AS brand, coalesce(item_name, '') AS item_name,
        coalesce(size_kr, '') AS size_kr, coalesce(est_payout, 0) AS est_payout, coalesce(cn_lowest, 0) AS cn_lowest,
        coalesce(avg_30_day, 0) AS avg_30_day, coalesce(total_sales, 0) AS total_sales,
        coalesce(offer_price, 0) AS offer_price, coalesce(goods_no, '') AS goods_no,
        coalesce(in_stock, false) AS in_stock, coalesce(product_name, '') AS offer_name, snap_date
    FROM (
        SELECT DISTINCT p.* EXCLUDE (pick_id, snapshot_at), product_name, strftime(snapshot_at, '%Y-%m-%d') AS snap_date
        FROM pick_log p LEFT JOIN offer_log o ON p.goods_no = o.goods_no
    )
)
