WITH h AS (
  SELECT md5(coalesce(VendorID, '') || coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(PULocationID, '') || coalesce(DOLocationID, '')
             || coalesce(CAST(fare_amount AS VARCHAR), '') || coalesce(CAST(trip_distance AS VARCHAR), '')) AS unique_row_id,
         source_file AS filename, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge
  FROM green_trips
), f AS (
  SELECT *, min(filename) OVER (PARTITION BY unique_row_id) AS first_file FROM h
)
SELECT * EXCLUDE (first_file) FROM f WHERE filename = first_file
