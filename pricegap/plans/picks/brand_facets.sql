SELECT brand, (row_number() OVER (ORDER BY brand))::INT AS position
FROM (SELECT DISTINCT coalesce(brand, '') AS brand FROM pick_log)
