SELECT coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '1970-01-01 00:00:00') AS lpep_pickup_datetime,
       coalesce(strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '1970-01-01 00:00:00') AS lpep_dropoff_datetime,
       coalesce(CASE WHEN regexp_full_match(PULocationID, '[+-]?[0-9]+') THEN TRY_CAST(PULocationID AS INTEGER) END, 0) AS PULocationID,
       coalesce(CASE WHEN regexp_full_match(DOLocationID, '[+-]?[0-9]+') THEN TRY_CAST(DOLocationID AS INTEGER) END, 0) AS DOLocationID,
       coalesce(passenger_count, 1) AS passenger_count,
       coalesce(trip_distance, 0.0) AS trip_distance,
       coalesce(tip_amount, 0.0) AS tip_amount
FROM green_trips WHERE source_file = 'green_tripdata_2019-10.csv'
