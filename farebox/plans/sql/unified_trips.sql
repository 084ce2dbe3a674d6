-- Distinct trips of every table with a known pickup and no earlier drop-off, in common columns.
WITH legacy AS (
  SELECT DISTINCT *,
         CASE WHEN regexp_full_match(Trip_Pickup_DateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(Trip_Pickup_DateTime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS pickup,
         CASE WHEN regexp_full_match(Trip_Dropoff_DateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(Trip_Dropoff_DateTime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS dropoff
  FROM yellow_legacy_trips
), t AS (
  SELECT pickup_datetime AS pickup, dropoff_datetime AS dropoff, PULocationID AS pickup_zone, DOLocationID AS dropoff_zone,
         trip_miles AS miles, base_passenger_fare AS fare, tips AS tip, tolls, source_file FROM (SELECT DISTINCT * FROM hv_trips)
  UNION ALL SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
         trip_distance, fare_amount, tip_amount, tolls_amount, source_file FROM (SELECT DISTINCT * FROM yellow_trips)
  UNION ALL SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
         trip_distance, fare_amount, tip_amount, tolls_amount, source_file FROM (SELECT DISTINCT * FROM green_trips)
  UNION ALL SELECT Pickup_datetime, DropOff_datetime, PULocationID, DOLocationID,
         NULL, NULL, NULL, NULL, source_file FROM (SELECT DISTINCT * FROM fhv_trips)
  UNION ALL SELECT pickup, dropoff, NULL, NULL, Trip_Distance, Fare_Amt, Tip_Amt, Tolls_Amt, source_file FROM legacy
)
SELECT split_part(source_file, '/', 1) AS service, CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year,
       pickup, dropoff, pickup_zone, dropoff_zone, miles, fare, tip, tolls, source_file
FROM t WHERE pickup IS NOT NULL AND (dropoff IS NULL OR dropoff >= pickup)
