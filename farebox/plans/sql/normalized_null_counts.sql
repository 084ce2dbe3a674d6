-- Nulls per normalised column and yellow year folder.
WITH norm AS (
  SELECT CAST(VendorID AS VARCHAR) AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, TRY_CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
         trip_distance, CAST(NULL AS DOUBLE) AS pickup_longitude, CAST(NULL AS DOUBLE) AS pickup_latitude,
         CAST(RatecodeID AS VARCHAR) AS rate_code, store_and_fwd_flag,
         CAST(NULL AS DOUBLE) AS dropoff_longitude, CAST(NULL AS DOUBLE) AS dropoff_latitude,
         payment_type, fare_amount, extra AS surcharge, mta_tax, tip_amount, tolls_amount, total_amount,
         congestion_surcharge, Airport_fee AS airport_fee, TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS source_year
  FROM yellow_trips
  UNION ALL
  SELECT vendor_name, CASE WHEN regexp_full_match(Trip_Pickup_DateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(Trip_Pickup_DateTime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(Trip_Dropoff_DateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(Trip_Dropoff_DateTime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END, Passenger_Count,
         Trip_Distance, Start_Lon, Start_Lat, CAST(Rate_Code AS VARCHAR), store_and_forward, End_Lon, End_Lat,
         CASE lower(trim(Payment_Type)) WHEN 'credit' THEN 1 WHEN 'cash' THEN 2 WHEN 'no charge' THEN 3
              WHEN 'dispute' THEN 4 END,
         Fare_Amt, surcharge, mta_tax, Tip_Amt, Tolls_Amt, Total_Amt, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
         TRY_CAST(split_part(source_file, '/', 2) AS INTEGER)
  FROM yellow_legacy_trips
)
SELECT source_year, 'vendor_id' AS column_name, CAST(count(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'pickup_datetime' AS column_name, CAST(count(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'dropoff_datetime' AS column_name, CAST(count(*) FILTER (WHERE dropoff_datetime IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'passenger_count' AS column_name, CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'trip_distance' AS column_name, CAST(count(*) FILTER (WHERE trip_distance IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'pickup_longitude' AS column_name, CAST(count(*) FILTER (WHERE pickup_longitude IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'pickup_latitude' AS column_name, CAST(count(*) FILTER (WHERE pickup_latitude IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'rate_code' AS column_name, CAST(count(*) FILTER (WHERE rate_code IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'store_and_fwd_flag' AS column_name, CAST(count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'dropoff_longitude' AS column_name, CAST(count(*) FILTER (WHERE dropoff_longitude IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'dropoff_latitude' AS column_name, CAST(count(*) FILTER (WHERE dropoff_latitude IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'payment_type' AS column_name, CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'fare_amount' AS column_name, CAST(count(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'surcharge' AS column_name, CAST(count(*) FILTER (WHERE surcharge IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'mta_tax' AS column_name, CAST(count(*) FILTER (WHERE mta_tax IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'tip_amount' AS column_name, CAST(count(*) FILTER (WHERE tip_amount IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'tolls_amount' AS column_name, CAST(count(*) FILTER (WHERE tolls_amount IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'congestion_surcharge' AS column_name, CAST(count(*) FILTER (WHERE congestion_surcharge IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
UNION ALL
SELECT source_year, 'airport_fee' AS column_name, CAST(count(*) FILTER (WHERE airport_fee IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM norm GROUP BY 1
