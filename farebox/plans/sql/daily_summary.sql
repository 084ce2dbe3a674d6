-- Per pickup day of all high-volume rows: pickups, requests and drop-offs on their own days, mean miles.
WITH ev AS (
  SELECT CAST(pickup_datetime AS DATE) AS day, 0 AS kind, trip_miles AS miles FROM hv_trips
  UNION ALL SELECT CAST(request_datetime AS DATE), 1, NULL FROM hv_trips
  UNION ALL SELECT CAST(dropoff_datetime AS DATE), 2, NULL FROM hv_trips
), agg AS (
  SELECT day,
         count(*) FILTER (WHERE kind = 0) AS trip_count,
         count(*) FILTER (WHERE kind = 1) AS request_count,
         count(*) FILTER (WHERE kind = 2) AS drop_count,
         avg(miles) AS average_miles
  FROM ev WHERE day IS NOT NULL GROUP BY day
)
SELECT dayname(day) AS week,
       CAST(dayofweek(day) + 1 AS INTEGER) AS week_number,
       day AS pickup,
       CAST(trip_count AS BIGINT) AS trip_count,
       CAST(nullif(request_count, 0) AS BIGINT) AS request_count,
       CAST(nullif(drop_count, 0) AS BIGINT) AS drop_count,
       CAST(average_miles AS DOUBLE) AS average_miles
FROM agg WHERE trip_count > 0
