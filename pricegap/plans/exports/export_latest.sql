-- uses: named_files
SELECT folder, arg_max(path, day) AS path, max(day) AS load_date, count(day) AS export_count
FROM (
    SELECT *, try_strptime(regexp_extract(name, '^Export item search results([0-9]{8})\.xlsx$', 1), '%Y%m%d')::DATE
        AS day
    FROM named_files
)
GROUP BY folder
