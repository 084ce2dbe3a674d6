-- Chains of trips with pickups at most ten minutes apart; each chain fills half as many cars.
WITH trips AS (
    SELECT DISTINCT * FROM hv_trips WHERE pickup_datetime IS NOT NULL
), moments AS (
    SELECT PULocationID, DOLocationID, pickup_datetime, count(*) AS trips FROM trips GROUP BY ALL
), marked AS (
    SELECT *,
           coalesce(pickup_datetime - lag(pickup_datetime) OVER pair > INTERVAL 10 MINUTE, true)::INT AS begins
    FROM moments WINDOW pair AS (PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime)
), chained AS (
    SELECT *, sum(begins) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime
                                ROWS UNBOUNDED PRECEDING) AS chain
    FROM marked
), chains AS (
    SELECT PULocationID, DOLocationID, chain, sum(trips) AS trips FROM chained GROUP BY ALL
)
SELECT PULocationID AS pickup_zone, DOLocationID AS dropoff_zone, sum(trips)::BIGINT AS trip_count,
       sum(trips // 2)::BIGINT AS shared_cars
FROM chains GROUP BY ALL
