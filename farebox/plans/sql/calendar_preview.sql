-- First twenty rows of the legacy calendar.
WITH cal AS (SELECT CASE WHEN regexp_full_match(substr(Trip_Pickup_DateTime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(Trip_Pickup_DateTime, 1, 10), '%Y-%m-%d') AS DATE) END AS d FROM yellow_legacy_trips)
SELECT CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS count FROM cal GROUP BY 1, 2 ORDER BY month NULLS FIRST, day NULLS FIRST LIMIT 20
