-- Null count of every high-volume column.
SELECT CAST(count(*) FILTER (WHERE "hvfhs_license_num" IS NULL) AS BIGINT) AS "hvfhs_license_num",
       CAST(count(*) FILTER (WHERE "dispatching_base_num" IS NULL) AS BIGINT) AS "dispatching_base_num",
       CAST(count(*) FILTER (WHERE "originating_base_num" IS NULL) AS BIGINT) AS "originating_base_num",
       CAST(count(*) FILTER (WHERE "request_datetime" IS NULL) AS BIGINT) AS "request_datetime",
       CAST(count(*) FILTER (WHERE "on_scene_datetime" IS NULL) AS BIGINT) AS "on_scene_datetime",
       CAST(count(*) FILTER (WHERE "pickup_datetime" IS NULL) AS BIGINT) AS "pickup_datetime",
       CAST(count(*) FILTER (WHERE "dropoff_datetime" IS NULL) AS BIGINT) AS "dropoff_datetime",
       CAST(count(*) FILTER (WHERE "PULocationID" IS NULL) AS BIGINT) AS "PULocationID",
       CAST(count(*) FILTER (WHERE "DOLocationID" IS NULL) AS BIGINT) AS "DOLocationID",
       CAST(count(*) FILTER (WHERE "trip_miles" IS NULL) AS BIGINT) AS "trip_miles",
       CAST(count(*) FILTER (WHERE "trip_time" IS NULL) AS BIGINT) AS "trip_time",
       CAST(count(*) FILTER (WHERE "base_passenger_fare" IS NULL) AS BIGINT) AS "base_passenger_fare",
       CAST(count(*) FILTER (WHERE "tolls" IS NULL) AS BIGINT) AS "tolls",
       CAST(count(*) FILTER (WHERE "bcf" IS NULL) AS BIGINT) AS "bcf",
       CAST(count(*) FILTER (WHERE "sales_tax" IS NULL) AS BIGINT) AS "sales_tax",
       CAST(count(*) FILTER (WHERE "congestion_surcharge" IS NULL) AS BIGINT) AS "congestion_surcharge",
       CAST(count(*) FILTER (WHERE "airport_fee" IS NULL) AS BIGINT) AS "airport_fee",
       CAST(count(*) FILTER (WHERE "tips" IS NULL) AS BIGINT) AS "tips",
       CAST(count(*) FILTER (WHERE "driver_pay" IS NULL) AS BIGINT) AS "driver_pay",
       CAST(count(*) FILTER (WHERE "shared_request_flag" IS NULL) AS BIGINT) AS "shared_request_flag",
       CAST(count(*) FILTER (WHERE "shared_match_flag" IS NULL) AS BIGINT) AS "shared_match_flag",
       CAST(count(*) FILTER (WHERE "access_a_ride_flag" IS NULL) AS BIGINT) AS "access_a_ride_flag",
       CAST(count(*) FILTER (WHERE "wav_request_flag" IS NULL) AS BIGINT) AS "wav_request_flag",
       CAST(count(*) FILTER (WHERE "wav_match_flag" IS NULL) AS BIGINT) AS "wav_match_flag",
       CAST(count(*) FILTER (WHERE "source_file" IS NULL) AS BIGINT) AS "source_file"
FROM hv_trips
