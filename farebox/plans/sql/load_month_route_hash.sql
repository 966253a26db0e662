WITH h AS (
  SELECT unhex(md5(coalesce(VendorID, '') || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(PULocationID, '') || coalesce(DOLocationID, ''))) AS unique_row_id,
         source_file AS filename, *
  FROM yellow_trips
), f AS (
  SELECT *, min(filename) OVER (PARTITION BY unique_row_id) AS first_file FROM h
)
SELECT unique_row_id, filename,
       VendorID,
       tpep_pickup_datetime,
       tpep_dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance,
       RatecodeID,
       store_and_fwd_flag,
       PULocationID,
       DOLocationID,
       CAST(payment_type AS BIGINT) AS payment_type,
       CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount,
       CAST(extra AS DECIMAL(18,2)) AS extra,
       CAST(mta_tax AS DECIMAL(18,2)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,2)) AS tolls_amount,
       CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       CAST(congestion_surcharge AS DECIMAL(18,2)) AS congestion_surcharge
FROM f WHERE filename = first_file
