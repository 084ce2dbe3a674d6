-- Nulls of every stored column of every trip table per year folder, long form.
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'hvfhs_license_num' AS column_name, CAST(count(*) FILTER (WHERE "hvfhs_license_num" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'dispatching_base_num' AS column_name, CAST(count(*) FILTER (WHERE "dispatching_base_num" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'originating_base_num' AS column_name, CAST(count(*) FILTER (WHERE "originating_base_num" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'request_datetime' AS column_name, CAST(count(*) FILTER (WHERE "request_datetime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'on_scene_datetime' AS column_name, CAST(count(*) FILTER (WHERE "on_scene_datetime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'pickup_datetime' AS column_name, CAST(count(*) FILTER (WHERE "pickup_datetime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'dropoff_datetime' AS column_name, CAST(count(*) FILTER (WHERE "dropoff_datetime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'PULocationID' AS column_name, CAST(count(*) FILTER (WHERE "PULocationID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'DOLocationID' AS column_name, CAST(count(*) FILTER (WHERE "DOLocationID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'trip_miles' AS column_name, CAST(count(*) FILTER (WHERE "trip_miles" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'trip_time' AS column_name, CAST(count(*) FILTER (WHERE "trip_time" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'base_passenger_fare' AS column_name, CAST(count(*) FILTER (WHERE "base_passenger_fare" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'tolls' AS column_name, CAST(count(*) FILTER (WHERE "tolls" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'bcf' AS column_name, CAST(count(*) FILTER (WHERE "bcf" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'sales_tax' AS column_name, CAST(count(*) FILTER (WHERE "sales_tax" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'congestion_surcharge' AS column_name, CAST(count(*) FILTER (WHERE "congestion_surcharge" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'airport_fee' AS column_name, CAST(count(*) FILTER (WHERE "airport_fee" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'tips' AS column_name, CAST(count(*) FILTER (WHERE "tips" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'driver_pay' AS column_name, CAST(count(*) FILTER (WHERE "driver_pay" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'shared_request_flag' AS column_name, CAST(count(*) FILTER (WHERE "shared_request_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'shared_match_flag' AS column_name, CAST(count(*) FILTER (WHERE "shared_match_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'access_a_ride_flag' AS column_name, CAST(count(*) FILTER (WHERE "access_a_ride_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'wav_request_flag' AS column_name, CAST(count(*) FILTER (WHERE "wav_request_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'hv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'wav_match_flag' AS column_name, CAST(count(*) FILTER (WHERE "wav_match_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'VendorID' AS column_name, CAST(count(*) FILTER (WHERE "VendorID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'tpep_pickup_datetime' AS column_name, CAST(count(*) FILTER (WHERE "tpep_pickup_datetime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'tpep_dropoff_datetime' AS column_name, CAST(count(*) FILTER (WHERE "tpep_dropoff_datetime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'passenger_count' AS column_name, CAST(count(*) FILTER (WHERE "passenger_count" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'trip_distance' AS column_name, CAST(count(*) FILTER (WHERE "trip_distance" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'RatecodeID' AS column_name, CAST(count(*) FILTER (WHERE "RatecodeID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'store_and_fwd_flag' AS column_name, CAST(count(*) FILTER (WHERE "store_and_fwd_flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'PULocationID' AS column_name, CAST(count(*) FILTER (WHERE "PULocationID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'DOLocationID' AS column_name, CAST(count(*) FILTER (WHERE "DOLocationID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'payment_type' AS column_name, CAST(count(*) FILTER (WHERE "payment_type" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'fare_amount' AS column_name, CAST(count(*) FILTER (WHERE "fare_amount" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'extra' AS column_name, CAST(count(*) FILTER (WHERE "extra" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'mta_tax' AS column_name, CAST(count(*) FILTER (WHERE "mta_tax" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'tip_amount' AS column_name, CAST(count(*) FILTER (WHERE "tip_amount" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'tolls_amount' AS column_name, CAST(count(*) FILTER (WHERE "tolls_amount" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'improvement_surcharge' AS column_name, CAST(count(*) FILTER (WHERE "improvement_surcharge" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE "total_amount" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'congestion_surcharge' AS column_name, CAST(count(*) FILTER (WHERE "congestion_surcharge" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Airport_fee' AS column_name, CAST(count(*) FILTER (WHERE "Airport_fee" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'vendor_name' AS column_name, CAST(count(*) FILTER (WHERE "vendor_name" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Trip_Pickup_DateTime' AS column_name, CAST(count(*) FILTER (WHERE "Trip_Pickup_DateTime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Trip_Dropoff_DateTime' AS column_name, CAST(count(*) FILTER (WHERE "Trip_Dropoff_DateTime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Passenger_Count' AS column_name, CAST(count(*) FILTER (WHERE "Passenger_Count" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Trip_Distance' AS column_name, CAST(count(*) FILTER (WHERE "Trip_Distance" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Start_Lon' AS column_name, CAST(count(*) FILTER (WHERE "Start_Lon" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Start_Lat' AS column_name, CAST(count(*) FILTER (WHERE "Start_Lat" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Rate_Code' AS column_name, CAST(count(*) FILTER (WHERE "Rate_Code" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'store_and_forward' AS column_name, CAST(count(*) FILTER (WHERE "store_and_forward" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'End_Lon' AS column_name, CAST(count(*) FILTER (WHERE "End_Lon" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'End_Lat' AS column_name, CAST(count(*) FILTER (WHERE "End_Lat" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Payment_Type' AS column_name, CAST(count(*) FILTER (WHERE "Payment_Type" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Fare_Amt' AS column_name, CAST(count(*) FILTER (WHERE "Fare_Amt" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'surcharge' AS column_name, CAST(count(*) FILTER (WHERE "surcharge" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'mta_tax' AS column_name, CAST(count(*) FILTER (WHERE "mta_tax" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Tip_Amt' AS column_name, CAST(count(*) FILTER (WHERE "Tip_Amt" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Tolls_Amt' AS column_name, CAST(count(*) FILTER (WHERE "Tolls_Amt" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'yellow_legacy_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Total_Amt' AS column_name, CAST(count(*) FILTER (WHERE "Total_Amt" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM yellow_legacy_trips GROUP BY 2
UNION ALL
SELECT 'fhv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Dispatching_base_num' AS column_name, CAST(count(*) FILTER (WHERE "Dispatching_base_num" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM fhv_trips GROUP BY 2
UNION ALL
SELECT 'fhv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'Pickup_datetime' AS column_name, CAST(count(*) FILTER (WHERE "Pickup_datetime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM fhv_trips GROUP BY 2
UNION ALL
SELECT 'fhv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'DropOff_datetime' AS column_name, CAST(count(*) FILTER (WHERE "DropOff_datetime" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM fhv_trips GROUP BY 2
UNION ALL
SELECT 'fhv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'PULocationID' AS column_name, CAST(count(*) FILTER (WHERE "PULocationID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM fhv_trips GROUP BY 2
UNION ALL
SELECT 'fhv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'DOLocationID' AS column_name, CAST(count(*) FILTER (WHERE "DOLocationID" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM fhv_trips GROUP BY 2
UNION ALL
SELECT 'fhv_trips' AS table_name, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year, 'SR_Flag' AS column_name, CAST(count(*) FILTER (WHERE "SR_Flag" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM fhv_trips GROUP BY 2
