SELECT seq, goods_no, CASE WHEN len(sizes) > 0 THEN to_json(sizes)::VARCHAR END AS sizes_json
FROM offer_log
