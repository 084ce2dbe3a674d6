-- Rows per event and calendar day; a null time leaves the row out of that event only.
SELECT 'pickup' AS event, CAST(pickup_datetime AS DATE) AS day, CAST(count(*) AS BIGINT) AS count
FROM hv_trips WHERE pickup_datetime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'request', CAST(request_datetime AS DATE), CAST(count(*) AS BIGINT)
FROM hv_trips WHERE request_datetime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dropoff', CAST(dropoff_datetime AS DATE), CAST(count(*) AS BIGINT)
FROM hv_trips WHERE dropoff_datetime IS NOT NULL GROUP BY 2
