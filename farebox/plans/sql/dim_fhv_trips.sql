WITH s AS (
  SELECT dispatching_base_num, pickup_datetime, dropoff_datetime,
         CASE WHEN regexp_full_match(trim(pulocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid) AS INTEGER) END AS pickup_locationid,
         CASE WHEN regexp_full_match(trim(dolocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(dolocationid) AS INTEGER) END AS dropoff_locationid,
         sr_flag, affiliated_base_number
  FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
), z AS (SELECT * FROM taxi_zones WHERE borough <> 'Unknown')
SELECT s.*, year(s.pickup_datetime)::INTEGER AS year, month(s.pickup_datetime)::INTEGER AS month,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM s JOIN z pz ON s.pickup_locationid = pz.locationid
       JOIN z dz ON s.dropoff_locationid = dz.locationid
