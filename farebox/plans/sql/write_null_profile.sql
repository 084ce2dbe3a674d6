-- Null counts of every current-layout yellow column, one wide row per year folder.
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year,
       CAST(count(*) FILTER (WHERE "VendorID" IS NULL) AS BIGINT) AS "VendorID",
       CAST(count(*) FILTER (WHERE "tpep_pickup_datetime" IS NULL) AS BIGINT) AS "tpep_pickup_datetime",
       CAST(count(*) FILTER (WHERE "tpep_dropoff_datetime" IS NULL) AS BIGINT) AS "tpep_dropoff_datetime",
       CAST(count(*) FILTER (WHERE "passenger_count" IS NULL) AS BIGINT) AS "passenger_count",
       CAST(count(*) FILTER (WHERE "trip_distance" IS NULL) AS BIGINT) AS "trip_distance",
       CAST(count(*) FILTER (WHERE "RatecodeID" IS NULL) AS BIGINT) AS "RatecodeID",
       CAST(count(*) FILTER (WHERE "store_and_fwd_flag" IS NULL) AS BIGINT) AS "store_and_fwd_flag",
       CAST(count(*) FILTER (WHERE "PULocationID" IS NULL) AS BIGINT) AS "PULocationID",
       CAST(count(*) FILTER (WHERE "DOLocationID" IS NULL) AS BIGINT) AS "DOLocationID",
       CAST(count(*) FILTER (WHERE "payment_type" IS NULL) AS BIGINT) AS "payment_type",
       CAST(count(*) FILTER (WHERE "fare_amount" IS NULL) AS BIGINT) AS "fare_amount",
       CAST(count(*) FILTER (WHERE "extra" IS NULL) AS BIGINT) AS "extra",
       CAST(count(*) FILTER (WHERE "mta_tax" IS NULL) AS BIGINT) AS "mta_tax",
       CAST(count(*) FILTER (WHERE "tip_amount" IS NULL) AS BIGINT) AS "tip_amount",
       CAST(count(*) FILTER (WHERE "tolls_amount" IS NULL) AS BIGINT) AS "tolls_amount",
       CAST(count(*) FILTER (WHERE "improvement_surcharge" IS NULL) AS BIGINT) AS "improvement_surcharge",
       CAST(count(*) FILTER (WHERE "total_amount" IS NULL) AS BIGINT) AS "total_amount",
       CAST(count(*) FILTER (WHERE "congestion_surcharge" IS NULL) AS BIGINT) AS "congestion_surcharge",
       CAST(count(*) FILTER (WHERE "Airport_fee" IS NULL) AS BIGINT) AS "Airport_fee"
FROM yellow_trips GROUP BY 1
