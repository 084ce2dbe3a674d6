-- Mean miles per pickup day, with a null-day group.
SELECT CAST(pickup_datetime AS DATE) AS pickup, CAST(avg(trip_miles) AS DOUBLE) AS average_miles
FROM hv_trips GROUP BY 1
