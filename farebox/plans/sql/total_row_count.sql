-- Rows of all four trip tables together.
SELECT CAST((SELECT count(*) FROM hv_trips) + (SELECT count(*) FROM yellow_trips) + (SELECT count(*) FROM yellow_legacy_trips) + (SELECT count(*) FROM fhv_trips) AS BIGINT) AS total_rows
