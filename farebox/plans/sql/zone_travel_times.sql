-- Trips, median and 90th-percentile duration per pair of pickup and drop-off zone; both are durations of real trips.
WITH t AS (
  SELECT PULocationID AS a, DOLocationID AS b, epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS us FROM hv_trips
  UNION ALL SELECT PULocationID, DOLocationID, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) FROM yellow_trips
  UNION ALL SELECT PULocationID, DOLocationID, epoch_us(DropOff_datetime) - epoch_us(Pickup_datetime) FROM fhv_trips
  UNION ALL SELECT PULocationID, DOLocationID, epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) FROM green_trips
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY a, b ORDER BY us) AS n, count(*) OVER (PARTITION BY a, b) AS trips
  FROM t WHERE us > 0 AND a IS NOT NULL AND b IS NOT NULL
)
SELECT a AS pickup_zone, b AS dropoff_zone, count(*) AS trip_count,
       min(us) FILTER (2 * n >= trips) / 1e6 AS median_seconds, min(us) FILTER (10 * n >= 9 * trips) / 1e6 AS slow_seconds
FROM ranked GROUP BY 1, 2
