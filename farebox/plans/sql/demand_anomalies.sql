-- Each calendar day of a service against the same weekday in the weeks around it, by a join on the day.
WITH trips AS (
    SELECT source_file, pickup_datetime::DATE AS day FROM hv_trips
    UNION ALL SELECT source_file, tpep_pickup_datetime::DATE FROM yellow_trips
    UNION ALL SELECT source_file, CASE WHEN regexp_full_match(left(Trip_Pickup_DateTime, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                       THEN try_cast(left(Trip_Pickup_DateTime, 10) AS DATE) END FROM yellow_legacy_trips
    UNION ALL SELECT source_file, Pickup_datetime::DATE FROM fhv_trips
    UNION ALL SELECT source_file, lpep_pickup_datetime::DATE FROM green_trips
), marked AS (
    SELECT split_part(source_file, '/', 1) AS service, day,
           try_cast(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01' AS DATE) AS month
    FROM trips
), calendar AS (
    SELECT service, unnest(generate_series(min(month), last_day(max(month)), INTERVAL 1 DAY))::DATE AS day
    FROM marked GROUP BY service
), counts AS (
    SELECT c.service, c.day, count(m.day) AS trip_count
    FROM calendar c LEFT JOIN marked m ON m.service = c.service AND m.day = c.day GROUP BY ALL
), neighbours AS (
    SELECT a.service, a.day, a.trip_count, b.trip_count AS near
    FROM counts a LEFT JOIN counts b
      ON b.service = a.service AND b.day <> a.day AND abs(b.day - a.day) <= 28 AND (b.day - a.day) % 7 = 0
), expectations AS (
    SELECT *, median(near) OVER (PARTITION BY service, day) AS expected FROM neighbours
), spreads AS (
    SELECT service, day, trip_count, expected, greatest(median(abs(near - expected)), 1) AS spread
    FROM expectations GROUP BY ALL
)
SELECT service, day, trip_count, expected::DOUBLE AS expected, spread::DOUBLE AS spread,
       abs(trip_count - expected) > 5 * spread AS unusual
FROM spreads
