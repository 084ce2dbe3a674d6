-- Trips per month, pickup zone and service, and their share of all services' trips in that month and zone.
WITH t AS (
  SELECT pickup_datetime AS ts, PULocationID AS zone, 'HighVolume' AS service FROM hv_trips
  UNION ALL SELECT tpep_pickup_datetime, PULocationID, 'YellowTaxi' FROM yellow_trips
  UNION ALL SELECT Pickup_datetime, PULocationID, 'For-HireVehicle' FROM fhv_trips
  UNION ALL SELECT lpep_pickup_datetime, PULocationID, 'GreenTaxi' FROM green_trips
), known AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, zone, service FROM t WHERE ts IS NOT NULL AND zone IS NOT NULL
), everyone AS (
  SELECT month, zone, count(*) AS trips FROM known GROUP BY 1, 2
)
SELECT month, zone, service, count(*) AS trip_count, count(*) / any_value(trips) AS share
FROM known JOIN everyone USING (month, zone) GROUP BY 1, 2, 3
