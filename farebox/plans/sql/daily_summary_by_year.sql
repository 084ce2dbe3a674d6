-- Each high-volume year folder summarised alone, per pickup day.
WITH days AS (
  SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, CAST(pickup_datetime AS DATE) AS pickup_day,
         CAST(request_datetime AS DATE) AS request_day, CAST(dropoff_datetime AS DATE) AS dropoff_day,
         trip_miles AS miles
  FROM hv_trips
),
ev AS (
  SELECT source_year, pickup_day AS day, 0 AS kind, miles FROM days
  UNION ALL SELECT source_year, request_day, 1, NULL FROM days
  UNION ALL SELECT source_year, dropoff_day, 2, NULL FROM days
), agg AS (
  SELECT source_year, day,
         count(*) FILTER (WHERE kind = 0) AS trip_count,
         count(*) FILTER (WHERE kind = 1) AS request_count,
         count(*) FILTER (WHERE kind = 2) AS drop_count,
         avg(miles) AS average_miles
  FROM ev WHERE day IS NOT NULL GROUP BY source_year, day
), summary AS (
  SELECT source_year, dayname(day) AS week, CAST(dayofweek(day) + 1 AS INTEGER) AS week_number, day AS pickup,
         CAST(trip_count AS BIGINT) AS trip_count,
         CAST(nullif(request_count, 0) AS BIGINT) AS request_count,
         CAST(nullif(drop_count, 0) AS BIGINT) AS drop_count,
         CAST(average_miles AS DOUBLE) AS average_miles
  FROM agg WHERE trip_count > 0
)
SELECT * FROM summary
