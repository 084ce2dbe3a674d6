-- Date parts of each legacy pickup text.
WITH cal AS (SELECT Trip_Pickup_DateTime, CASE WHEN regexp_full_match(substr(Trip_Pickup_DateTime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(Trip_Pickup_DateTime, 1, 10), '%Y-%m-%d') AS DATE) END AS d FROM yellow_legacy_trips)
SELECT Trip_Pickup_DateTime, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day FROM cal
