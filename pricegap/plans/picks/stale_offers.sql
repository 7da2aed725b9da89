-- uses: current_offers, offered_variants
SELECT * FROM (
    SELECT style_key, goods_no, price, updated_at AS found_at,
        ((SELECT max(updated_at)::DATE FROM offer_log) - updated_at::DATE)::INT AS age_days,
        (SELECT count(*) FROM offer_log l WHERE upper(rtrim(l.style_id, ' ')) = o.style_key
            AND (l.updated_at > o.updated_at OR (l.updated_at = o.updated_at AND l.seq > o.seq))) AS misses_since,
        (SELECT count(*) FROM offered_variants v WHERE is_pick AND v.style_key = o.style_key) AS picks_affected
    FROM current_offers o
)
WHERE misses_since >= 1 OR age_days > 3
