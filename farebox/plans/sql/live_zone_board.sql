-- Pickups per zone and sliding hour, late trips apart.
WITH trips AS (
    SELECT PULocationID AS zone, time_bucket(INTERVAL 15 MINUTE, pickup_datetime) AS quarter,
           coalesce(pickup_datetime < try_cast(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01' AS DATE),
                    false) AS late
    FROM hv_trips WHERE pickup_datetime IS NOT NULL
)
SELECT zone, quarter - k * INTERVAL 15 MINUTE AS window_start, count(*) FILTER (NOT late) AS pickups,
       count(*) FILTER (late) AS late_pickups
FROM trips, range(4) steps(k) GROUP BY ALL
