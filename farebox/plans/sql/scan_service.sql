-- Every high-volume row with its folder year.
SELECT *, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year FROM hv_trips
