-- High-volume rows per month and day of pickup, years pooled.
SELECT CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS count
FROM hv_trips GROUP BY 1, 2
