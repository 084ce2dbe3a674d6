-- Pickups and mean miles per pickup day; the null-day group counts zero pickups.
SELECT CAST(pickup_datetime AS DATE) AS pickup,
       CAST(count(pickup_datetime) AS BIGINT) AS pickup_total,
       CAST(avg(trip_miles) AS DOUBLE) AS average_miles
FROM hv_trips GROUP BY 1
