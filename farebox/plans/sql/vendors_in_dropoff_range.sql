SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2020-03-01 00:00:00' AND TIMESTAMP '2020-03-15 00:00:00'
