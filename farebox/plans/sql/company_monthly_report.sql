-- Trips, shared and wheelchair rides, median waits, fares and driver pay per high-volume company and month.
WITH t AS (
  SELECT *, epoch_us(pickup_datetime) - epoch_us(request_datetime) AS wait FROM hv_trips WHERE pickup_datetime IS NOT NULL
)
SELECT hvfhs_license_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trip_count,
       count(*) FILTER (shared_request_flag = 'Y') AS shared_requests,
       count(*) FILTER (shared_match_flag = 'Y') AS shared_matches,
       count(*) FILTER (wav_request_flag = 'Y') AS wheelchair_requests,
       median(wait) FILTER (wait >= 0) / 1e6 AS median_wait,
       median(wait) FILTER (wait >= 0 AND wav_request_flag = 'Y') / 1e6 AS median_wheelchair_wait,
       coalesce(sum(base_passenger_fare), 0) AS fare_total, coalesce(sum(driver_pay), 0) AS driver_pay_total
FROM t GROUP BY 1, 2
