SELECT regexp_replace(regexp_replace(size_spec, '\p{L}{3,}', 'w', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS variant_count, min(size_spec) AS example
FROM variants JOIN products USING (spu_id)
WHERE upper(rtrim(primary_cat, ' ')) IN ('SHOES', 'APPAREL', 'WOMEN''S APPAREL', 'KIDS'' APPAREL')
    AND NOT regexp_matches(size_spec, '[Kk][Rr][\t\n\v\f\r\x{85}\p{Z}]+[0-9]|SIZE[\t\n\v\f\r\x{85}\p{Z}]+[A-Z0-9]')
GROUP BY shape
