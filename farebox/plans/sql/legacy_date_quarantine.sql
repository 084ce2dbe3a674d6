-- Legacy rows whose pickup text is not a real date and time, with the reason.
SELECT *, CASE WHEN Trip_Pickup_DateTime IS NULL THEN 'missing' ELSE 'unparsable' END AS reason
FROM yellow_legacy_trips WHERE (CASE WHEN regexp_full_match(Trip_Pickup_DateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(Trip_Pickup_DateTime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) IS NULL
