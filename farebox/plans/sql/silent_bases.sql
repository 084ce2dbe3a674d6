-- Periods of each base with pickups at most a week apart, and those that ended.
WITH trips AS (
    SELECT upper(trim(Dispatching_base_num)) AS base, Pickup_datetime AS pickup,
           try_cast(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01' AS DATE) AS month
    FROM fhv_trips
), timely AS (
    SELECT base, pickup, count(*) AS trips FROM trips
    WHERE pickup >= month - INTERVAL 1 MONTH AND pickup < month + INTERVAL 1 MONTH GROUP BY ALL
), marked AS (
    SELECT *, coalesce(pickup - lag(pickup) OVER (PARTITION BY base ORDER BY pickup) > INTERVAL 7 DAY, true)::INT AS begins
    FROM timely
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY base ORDER BY pickup ROWS UNBOUNDED PRECEDING) AS period FROM marked
), periods AS (
    SELECT base, period, min(pickup) AS active_since, max(pickup) AS last_pickup, sum(trips)::BIGINT AS trip_count
    FROM numbered GROUP BY ALL
), followed AS (
    SELECT *, lead(active_since) OVER (PARTITION BY base ORDER BY period) AS resumed FROM periods
)
SELECT base, active_since, last_pickup, resumed, trip_count FROM followed
WHERE resumed IS NOT NULL OR last_pickup + INTERVAL 7 DAY < (SELECT max(pickup) FROM timely)
