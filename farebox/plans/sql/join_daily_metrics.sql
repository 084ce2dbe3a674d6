-- Pickup days left-joined with request and drop-off counts on their own days and mean miles of the day's pickups.
WITH p AS (SELECT CAST(pickup_datetime AS DATE) AS pickup, count(*) AS trip_count
           FROM hv_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1),
     r AS (SELECT CAST(request_datetime AS DATE) AS pickup, count(*) AS request_count
           FROM hv_trips WHERE request_datetime IS NOT NULL GROUP BY 1),
     d AS (SELECT CAST(dropoff_datetime AS DATE) AS pickup, count(*) AS drop_count
           FROM hv_trips WHERE dropoff_datetime IS NOT NULL GROUP BY 1),
     m AS (SELECT CAST(pickup_datetime AS DATE) AS pickup, avg(trip_miles) AS average_miles
           FROM hv_trips GROUP BY 1)
SELECT p.pickup, CAST(p.trip_count AS BIGINT) AS trip_count,
       CAST(r.request_count AS BIGINT) AS request_count,
       CAST(d.drop_count AS BIGINT) AS drop_count,
       CAST(m.average_miles AS DOUBLE) AS average_miles
FROM p LEFT JOIN r ON p.pickup = r.pickup
       LEFT JOIN d ON p.pickup = d.pickup
       LEFT JOIN m ON p.pickup = m.pickup
