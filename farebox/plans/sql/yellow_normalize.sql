-- Both yellow layouts in the declared 20-column schema with their folder year.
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
SELECT * FROM norm
