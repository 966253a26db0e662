SELECT md5(VendorID || '-' || strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
       CASE WHEN regexp_full_match(trim(CAST(VendorID AS VARCHAR)), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(VendorID AS VARCHAR)) AS INTEGER) END AS vendorid,
       CASE WHEN regexp_full_match(trim(CAST(RatecodeID AS VARCHAR)), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(RatecodeID AS VARCHAR)) AS INTEGER) END AS ratecodeid,
       CASE WHEN regexp_full_match(trim(CAST(PULocationID AS VARCHAR)), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(PULocationID AS VARCHAR)) AS INTEGER) END AS pickup_locationid,
       CASE WHEN regexp_full_match(trim(CAST(DOLocationID AS VARCHAR)), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(DOLocationID AS VARCHAR)) AS INTEGER) END AS dropoff_locationid,
       lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CASE WHEN regexp_full_match(trim(CAST(passenger_count AS VARCHAR)), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(passenger_count AS VARCHAR)) AS INTEGER) END AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance,
       CASE WHEN regexp_full_match(trim(CAST(trip_type AS VARCHAR)), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST(trip_type AS VARCHAR)) AS INTEGER) END AS trip_type,
       CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount,
       CAST(extra AS DECIMAL(18,2)) AS extra,
       CAST(mta_tax AS DECIMAL(18,2)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,2)) AS tolls_amount,
       CAST(ehail_fee AS DECIMAL(18,2)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       coalesce(payment_type, 0) AS payment_type,
       CASE coalesce(payment_type, 0) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
            WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description
FROM (
  SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime ORDER BY lpep_dropoff_datetime ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, RatecodeID ASC NULLS LAST, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, payment_type ASC NULLS LAST, trip_type ASC NULLS LAST, congestion_surcharge ASC NULLS LAST) AS rn
  FROM green_trips WHERE VendorID IS NOT NULL
) WHERE rn = 1
