-- Per listed file: rows, and those with a missing pickup day or one outside the file's month.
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
files AS (SELECT path, CAST(try_strptime(regexp_extract(path, '_([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01', '%Y-%m-%d') AS DATE) AS m FROM lake_files)
SELECT f.path,
       CAST(count(d.source_file) AS BIGINT) AS row_count,
       CAST(count(d.source_file) FILTER (WHERE d.pickup_day IS NULL) AS BIGINT) AS null_pickup,
       CAST(count(d.source_file) FILTER (WHERE d.pickup_day < f.m) AS BIGINT) AS before_month,
       CAST(count(d.source_file) FILTER (WHERE d.pickup_day > last_day(f.m)) AS BIGINT) AS after_month
FROM files f LEFT JOIN days d ON d.source_file = f.path
GROUP BY f.path
