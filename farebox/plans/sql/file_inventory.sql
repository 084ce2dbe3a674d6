-- Listed files per service and year folder, in folder order.
SELECT split_part(path, '/', 1) AS service, TRY_CAST(split_part(path, '/', 2) AS INTEGER) AS source_year, regexp_extract(path, '[^/]*$') AS file_name
FROM lake_files ORDER BY service, source_year, file_name
