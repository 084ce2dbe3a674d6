-- Rows per listed file, zero for files without rows.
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
)
SELECT f.path, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count FROM lake_files f LEFT JOIN (SELECT source_file, count(*) AS n FROM days GROUP BY 1) c ON f.path = c.source_file
