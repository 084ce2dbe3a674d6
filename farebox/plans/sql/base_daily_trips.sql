-- For-hire trips and shared trips per normalised dispatching base and pickup day.
SELECT upper(trim(Dispatching_base_num)) AS base, CAST(Pickup_datetime AS DATE) AS pickup,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE SR_Flag = 1) AS BIGINT) AS shared_trips
FROM fhv_trips WHERE Pickup_datetime IS NOT NULL GROUP BY 1, 2
