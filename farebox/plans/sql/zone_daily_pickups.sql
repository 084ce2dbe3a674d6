-- High-volume pickups and mean miles per pickup day and pickup zone.
SELECT CAST(pickup_datetime AS DATE) AS pickup, PULocationID,
       CAST(count(*) AS BIGINT) AS trip_count, CAST(avg(trip_miles) AS DOUBLE) AS average_miles
FROM hv_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
