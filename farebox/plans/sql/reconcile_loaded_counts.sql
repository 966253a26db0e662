WITH y AS (
  SELECT source_file,
         md5(coalesce(VendorID, '') || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(PULocationID, '') || coalesce(DOLocationID, '')
             || coalesce(CAST(fare_amount AS VARCHAR), '') || coalesce(CAST(trip_distance AS VARCHAR), '')) AS id
  FROM yellow_trips
), g AS (
  SELECT source_file,
         md5(coalesce(VendorID, '') || coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(PULocationID, '') || coalesce(DOLocationID, '')
             || coalesce(CAST(fare_amount AS VARCHAR), '') || coalesce(CAST(trip_distance AS VARCHAR), '')) AS id
  FROM green_trips
), h AS (
  SELECT 'yellow' AS service, * FROM y UNION ALL SELECT 'green', * FROM g
), f AS (
  SELECT *, min(source_file) OVER (PARTITION BY service, id) AS first_file FROM h
)
SELECT service, source_file AS file_name, count(*)::BIGINT AS source_rows,
       count(*) FILTER (WHERE source_file = first_file)::BIGINT AS stored_rows,
       count(*) FILTER (WHERE source_file <> first_file)::BIGINT AS skipped_rows
FROM f GROUP BY service, source_file
