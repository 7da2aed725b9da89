-- uses: lookup_worklist
SELECT (row_number() OVER (ORDER BY style_key, brand NULLS FIRST, item_name NULLS FIRST))::INT AS position, *
FROM lookup_worklist
WHERE min_cn_lowest >= 50000
QUALIFY position <= 100
