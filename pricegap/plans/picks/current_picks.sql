-- uses: pick_run
SELECT *,
    'offer(' || offer_price || ') < cn_lowest(' || cn_lowest || ') * 0.85 = ' || round(cn_lowest * 0.85) || ' (15% fee)'
        AS pick_reason
FROM pick_run
