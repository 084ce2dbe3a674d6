-- Days of each listed month with no pickup in the same service's year folder.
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
files AS (SELECT split_part(path, '/', 1) AS service, TRY_CAST(split_part(path, '/', 2) AS INTEGER) AS source_year, CAST(try_strptime(regexp_extract(path, '_([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01', '%Y-%m-%d') AS DATE) AS m FROM lake_files),
cal AS (SELECT DISTINCT service, source_year, CAST(unnest(generate_series(m, last_day(m), INTERVAL 1 DAY)) AS DATE) AS missing_day FROM files WHERE m IS NOT NULL),
present AS (SELECT DISTINCT split_part(source_file, '/', 1) AS service, source_year, pickup_day FROM days WHERE pickup_day IS NOT NULL)
SELECT c.service, c.source_year, c.missing_day FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.service = c.service AND p.source_year = c.source_year AND p.pickup_day = c.missing_day)
