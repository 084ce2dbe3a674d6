-- Nulls per yellow year folder 2009-2024 and stored column of that year's layout, zeros for empty years.
SELECT coalesce(g.source_year, p.source_year) AS source_year, coalesce(g.column_name, p.column_name) AS column_name, CAST(coalesce(p.null_count, 0) AS BIGINT) AS null_count, CAST(coalesce(p.row_count, 0) AS BIGINT) AS row_count
FROM (SELECT CAST(y AS INTEGER) AS source_year, column_name FROM range(2009, 2011) r(y), (VALUES ('vendor_name'), ('Trip_Pickup_DateTime'), ('Trip_Dropoff_DateTime'), ('Passenger_Count'), ('Trip_Distance'), ('Start_Lon'), ('Start_Lat'), ('Rate_Code'), ('store_and_forward'), ('End_Lon'), ('End_Lat'), ('Payment_Type'), ('Fare_Amt'), ('surcharge'), ('mta_tax'), ('Tip_Amt'), ('Tolls_Amt'), ('Total_Amt')) c(column_name)) g
FULL OUTER JOIN (SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'vendor_name' AS column_name, CAST(count(*) FILTER (WHERE "vendor_name" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Trip_Pickup_DateTime' AS column_name, CAST(count(*) FILTER (WHERE "Trip_Pickup_DateTime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Trip_Dropoff_DateTime' AS column_name, CAST(count(*) FILTER (WHERE "Trip_Dropoff_DateTime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Passenger_Count' AS column_name, CAST(count(*) FILTER (WHERE "Passenger_Count" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Trip_Distance' AS column_name, CAST(count(*) FILTER (WHERE "Trip_Distance" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Start_Lon' AS column_name, CAST(count(*) FILTER (WHERE "Start_Lon" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Start_Lat' AS column_name, CAST(count(*) FILTER (WHERE "Start_Lat" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Rate_Code' AS column_name, CAST(count(*) FILTER (WHERE "Rate_Code" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'store_and_forward' AS column_name, CAST(count(*) FILTER (WHERE "store_and_forward" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'End_Lon' AS column_name, CAST(count(*) FILTER (WHERE "End_Lon" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'End_Lat' AS column_name, CAST(count(*) FILTER (WHERE "End_Lat" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Payment_Type' AS column_name, CAST(count(*) FILTER (WHERE "Payment_Type" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Fare_Amt' AS column_name, CAST(count(*) FILTER (WHERE "Fare_Amt" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'surcharge' AS column_name, CAST(count(*) FILTER (WHERE "surcharge" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'mta_tax' AS column_name, CAST(count(*) FILTER (WHERE "mta_tax" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Tip_Amt' AS column_name, CAST(count(*) FILTER (WHERE "Tip_Amt" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Tolls_Amt' AS column_name, CAST(count(*) FILTER (WHERE "Tolls_Amt" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Total_Amt' AS column_name, CAST(count(*) FILTER (WHERE "Total_Amt" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 1) p ON g.source_year = p.source_year AND g.column_name = p.column_name
UNION ALL
SELECT coalesce(g.source_year, p.source_year) AS source_year, coalesce(g.column_name, p.column_name) AS column_name, CAST(coalesce(p.null_count, 0) AS BIGINT) AS null_count, CAST(coalesce(p.row_count, 0) AS BIGINT) AS row_count
FROM (SELECT CAST(y AS INTEGER) AS source_year, column_name FROM range(2011, 2025) r(y), (VALUES ('VendorID'), ('tpep_pickup_datetime'), ('tpep_dropoff_datetime'), ('passenger_count'), ('trip_distance'), ('RatecodeID'), ('store_and_fwd_flag'), ('PULocationID'), ('DOLocationID'), ('payment_type'), ('fare_amount'), ('extra'), ('mta_tax'), ('tip_amount'), ('tolls_amount'), ('improvement_surcharge'), ('total_amount'), ('congestion_surcharge'), ('Airport_fee')) c(column_name)) g
FULL OUTER JOIN (SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'VendorID' AS column_name, CAST(count(*) FILTER (WHERE "VendorID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'tpep_pickup_datetime' AS column_name, CAST(count(*) FILTER (WHERE "tpep_pickup_datetime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'tpep_dropoff_datetime' AS column_name, CAST(count(*) FILTER (WHERE "tpep_dropoff_datetime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'passenger_count' AS column_name, CAST(count(*) FILTER (WHERE "passenger_count" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'trip_distance' AS column_name, CAST(count(*) FILTER (WHERE "trip_distance" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'RatecodeID' AS column_name, CAST(count(*) FILTER (WHERE "RatecodeID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'store_and_fwd_flag' AS column_name, CAST(count(*) FILTER (WHERE "store_and_fwd_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'PULocationID' AS column_name, CAST(count(*) FILTER (WHERE "PULocationID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'DOLocationID' AS column_name, CAST(count(*) FILTER (WHERE "DOLocationID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'payment_type' AS column_name, CAST(count(*) FILTER (WHERE "payment_type" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'fare_amount' AS column_name, CAST(count(*) FILTER (WHERE "fare_amount" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'extra' AS column_name, CAST(count(*) FILTER (WHERE "extra" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'mta_tax' AS column_name, CAST(count(*) FILTER (WHERE "mta_tax" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'tip_amount' AS column_name, CAST(count(*) FILTER (WHERE "tip_amount" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'tolls_amount' AS column_name, CAST(count(*) FILTER (WHERE "tolls_amount" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'improvement_surcharge' AS column_name, CAST(count(*) FILTER (WHERE "improvement_surcharge" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE "total_amount" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'congestion_surcharge' AS column_name, CAST(count(*) FILTER (WHERE "congestion_surcharge" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1
UNION ALL
SELECT TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Airport_fee' AS column_name, CAST(count(*) FILTER (WHERE "Airport_fee" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 1) p ON g.source_year = p.source_year AND g.column_name = p.column_name
