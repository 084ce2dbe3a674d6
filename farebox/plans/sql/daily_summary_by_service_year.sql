-- Daily summary per service and year folder, each folder alone.
WITH days AS (
  SELECT 'HighVolume' AS service, source_file, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year,
         CAST(pickup_datetime AS DATE) AS pickup_day, CAST(request_datetime AS DATE) AS request_day,
         CAST(dropoff_datetime AS DATE) AS dropoff_day, CAST(trip_miles AS DOUBLE) AS miles
  FROM hv_trips
  UNION ALL
  SELECT 'YellowTaxi', source_file, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER), CAST(tpep_pickup_datetime AS DATE), NULL,
         CAST(tpep_dropoff_datetime AS DATE), trip_distance
  FROM yellow_trips
  UNION ALL
  SELECT 'YellowTaxi', source_file, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER), CASE WHEN regexp_full_match(substr(Trip_Pickup_DateTime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(Trip_Pickup_DateTime, 1, 10), '%Y-%m-%d') AS DATE) END, NULL,
         CASE WHEN regexp_full_match(substr(Trip_Dropoff_DateTime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(Trip_Dropoff_DateTime, 1, 10), '%Y-%m-%d') AS DATE) END, Trip_Distance
  FROM yellow_legacy_trips
  UNION ALL
  SELECT 'For-HireVehicle', source_file, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER), CAST(Pickup_datetime AS DATE), NULL,
         CAST(DropOff_datetime AS DATE), NULL
  FROM fhv_trips
),
ev AS (
  SELECT service, source_year, pickup_day AS day, 0 AS kind, miles FROM days
  UNION ALL SELECT service, source_year, request_day, 1, NULL FROM days
  UNION ALL SELECT service, source_year, dropoff_day, 2, NULL FROM days
), agg AS (
  SELECT service, source_year, day,
         count(*) FILTER (WHERE kind = 0) AS trip_count,
         count(*) FILTER (WHERE kind = 1) AS request_count,
         count(*) FILTER (WHERE kind = 2) AS drop_count,
         avg(miles) AS average_miles
  FROM ev WHERE day IS NOT NULL GROUP BY service, source_year, day
), summary AS (
  SELECT service, source_year, dayname(day) AS week, CAST(dayofweek(day) + 1 AS INTEGER) AS week_number, day AS pickup,
         CAST(trip_count AS BIGINT) AS trip_count,
         CAST(nullif(request_count, 0) AS BIGINT) AS request_count,
         CAST(nullif(drop_count, 0) AS BIGINT) AS drop_count,
         CAST(average_miles AS DOUBLE) AS average_miles
  FROM agg WHERE trip_count > 0
)
SELECT * FROM summary
