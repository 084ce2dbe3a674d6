-- Per service and day, the most trips under way at once: tried at every pickup of the day and at its midnight.
WITH t AS (
  SELECT split_part(source_file, '/', 1) AS service, pickup_datetime AS a, dropoff_datetime AS b FROM hv_trips
  UNION ALL SELECT split_part(source_file, '/', 1), tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
  UNION ALL SELECT split_part(source_file, '/', 1), Pickup_datetime, DropOff_datetime FROM fhv_trips
  UNION ALL SELECT split_part(source_file, '/', 1), lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
  UNION ALL SELECT split_part(source_file, '/', 1),
         CASE WHEN regexp_full_match(Trip_Pickup_DateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(Trip_Pickup_DateTime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END,
         CASE WHEN regexp_full_match(Trip_Dropoff_DateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(Trip_Dropoff_DateTime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END
    FROM yellow_legacy_trips
), trips AS (
  SELECT * FROM t WHERE b > a
), moments AS (
  SELECT service, a AS moment FROM trips
  UNION SELECT service, unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY))
  FROM trips
), active AS (
  SELECT m.service, m.moment, count(*) AS n
  FROM moments m JOIN trips t ON t.service = m.service AND t.a <= m.moment AND t.b > m.moment GROUP BY 1, 2
)
SELECT service, CAST(moment AS DATE) AS day, max(n) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_time
FROM active GROUP BY 1, 2
