WITH once AS (
  SELECT DISTINCT 'Yellow' AS service_type, * EXCLUDE (source_file, congestion_surcharge, tpep_pickup_datetime, tpep_dropoff_datetime),
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime FROM yellow_trips
  UNION ALL BY NAME
  SELECT DISTINCT 'Green' AS service_type, * EXCLUDE (source_file, congestion_surcharge, lpep_pickup_datetime, lpep_dropoff_datetime),
         lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime FROM green_trips
), paid AS (
  SELECT *, date_trunc('month', pickup_datetime) AS month FROM once
  WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type IN (1, 2)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service_type, month ORDER BY fare_amount) AS place,
         count(*) OVER (PARTITION BY service_type, month) AS n FROM paid
), limits AS (
  SELECT service_type, month, quantile_cont(fare_amount, 0.97) AS p97, quantile_cont(fare_amount, 0.95) AS p95,
         quantile_cont(fare_amount, 0.90) AS p90, max(fare_amount) FILTER (place = 97 * (n - 1) // 100 + 1) AS below
  FROM ranked GROUP BY ALL
)
SELECT service_type, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount, p97, p95, p90
FROM paid JOIN limits USING (service_type, month) WHERE fare_amount > below
