-- High-volume rows of the 2021 folder.
SELECT * FROM hv_trips WHERE split_part(source_file, '/', 2) = '2021'
