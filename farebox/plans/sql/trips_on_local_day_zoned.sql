SELECT count(*) AS trips FROM yellow_trips
WHERE tpep_pickup_datetime >= '2020-10-14 22:00:00' AND tpep_pickup_datetime < '2020-10-15 22:00:00'
