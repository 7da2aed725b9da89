SELECT count(*) AS variant_count, count(size_kr) AS kr_sized, count(size_apparel) AS apparel_sized,
    count(*) FILTER (size_kr IS NULL AND size_apparel IS NULL) AS unsized
FROM variants
