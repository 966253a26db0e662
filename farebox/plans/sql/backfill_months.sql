WITH h AS (
  SELECT md5(coalesce(VendorID, '') || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(PULocationID, '') || coalesce(DOLocationID, '')
             || coalesce(CAST(fare_amount AS VARCHAR), '') || coalesce(CAST(trip_distance AS VARCHAR), ''))
           AS unique_row_id,
         source_file AS filename, * EXCLUDE (source_file)
  FROM yellow_trips
  WHERE source_file >= 'yellow_tripdata_2019-01.csv' AND source_file <= 'yellow_tripdata_2021-12.csv'
), f AS (
  SELECT *, min(filename) OVER (PARTITION BY unique_row_id) AS first_file FROM h
)
SELECT * EXCLUDE (first_file) FROM f WHERE filename = first_file
