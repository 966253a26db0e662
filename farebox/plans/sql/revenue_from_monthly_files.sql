WITH green_trips AS (
  SELECT * EXCLUDE (id, first_file) FROM (
    SELECT *, min(source_file) OVER (PARTITION BY id) AS first_file FROM (
      SELECT *, md5(coalesce(VendorID, '') || coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
                    || coalesce(strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
                    || coalesce(PULocationID, '') || coalesce(DOLocationID, '')
                    || coalesce(CAST(fare_amount AS VARCHAR), '') || coalesce(CAST(trip_distance AS VARCHAR), '')) AS id
      FROM green_trips))
  WHERE source_file = first_file
), yellow_trips AS (
  SELECT * EXCLUDE (id, first_file) FROM (
    SELECT *, min(source_file) OVER (PARTITION BY id) AS first_file FROM (
      SELECT *, md5(coalesce(VendorID, '') || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
                    || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
                    || coalesce(PULocationID, '') || coalesce(DOLocationID, '')
                    || coalesce(CAST(fare_amount AS VARCHAR), '') || coalesce(CAST(trip_distance AS VARCHAR), '')) AS id
      FROM yellow_trips))
  WHERE source_file = first_file
)
SELECT * FROM ({{monthly_zone_revenue}})
