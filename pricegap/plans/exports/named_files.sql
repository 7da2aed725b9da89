-- Every downloaded file with its path split into folder and name.
SELECT path, modified_at, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, regexp_extract(path, '[^/]*$') AS name
FROM export_files
