SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       (epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0 AS duration_hours
FROM yellow_trips
ORDER BY duration_hours DESC NULLS LAST, tpep_pickup_datetime ASC, PULocationID ASC NULLS LAST,
         DOLocationID ASC NULLS LAST
LIMIT 5
