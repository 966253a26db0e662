WITH green AS ({{stg_green_trips}}), yellow AS ({{stg_yellow_trips}}),
ids AS (
  SELECT 'stg_green_trips' AS model, 'pickup_locationid' AS column_name, pickup_locationid AS location_id FROM green
  UNION ALL SELECT 'stg_green_trips', 'dropoff_locationid', dropoff_locationid FROM green
  UNION ALL SELECT 'stg_yellow_trips', 'pickup_locationid', pickup_locationid FROM yellow
  UNION ALL SELECT 'stg_yellow_trips', 'dropoff_locationid', dropoff_locationid FROM yellow
)
SELECT model, column_name, location_id, count(*)::BIGINT AS failures
FROM ids
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY 1, 2, 3
