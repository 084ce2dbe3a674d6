-- Mean pickups per hour of day and weekday per service, over the weekday's pickup days; empty hours count 0.
WITH t AS (
  SELECT 'HighVolume' AS service, pickup_datetime AS ts FROM hv_trips
  UNION ALL SELECT 'YellowTaxi', tpep_pickup_datetime FROM yellow_trips
  UNION ALL SELECT 'YellowTaxi',
    CASE WHEN regexp_full_match(Trip_Pickup_DateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(Trip_Pickup_DateTime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END
    FROM yellow_legacy_trips
  UNION ALL SELECT 'For-HireVehicle', Pickup_datetime FROM fhv_trips
), per_hour AS (
  SELECT service, CAST(ts AS DATE) AS day, hour(ts) AS hour, count(*) AS trips
  FROM t WHERE ts IS NOT NULL GROUP BY 1, 2, 3
), days AS (
  SELECT service, dayname(day) AS week, dayofweek(day) AS sort_dow, count(DISTINCT day) AS n
  FROM per_hour GROUP BY 1, 2, 3
), sums AS (
  SELECT service, dayname(day) AS week, dayofweek(day) AS sort_dow, hour, sum(trips) AS trips
  FROM per_hour GROUP BY 1, 2, 3, 4
)
SELECT d.service, d.week, CAST(d.sort_dow AS INTEGER) AS sort_dow, CAST(h.hour AS INTEGER) AS hour,
       CAST(coalesce(s.trips, 0) / d.n AS DOUBLE) AS trip_count
FROM days d CROSS JOIN range(0, 24) h(hour)
LEFT JOIN sums s ON s.service = d.service AND s.sort_dow = d.sort_dow AND s.hour = h.hour
