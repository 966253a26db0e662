WITH h AS (
  SELECT source_file,
         md5(coalesce(VendorID, '') || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(PULocationID, '') || coalesce(DOLocationID, '')
             || coalesce(CAST(fare_amount AS VARCHAR), '') || coalesce(CAST(trip_distance AS VARCHAR), ''))
           AS id
  FROM yellow_trips
), f AS (
  SELECT *, min(source_file) OVER (PARTITION BY id) AS first_file FROM h
)
SELECT 'yellow' AS service, '2020' AS pattern, count(*)::BIGINT AS rows
FROM f WHERE source_file = first_file AND source_file LIKE '%2020%'
