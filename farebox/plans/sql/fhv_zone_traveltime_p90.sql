WITH s AS (
  SELECT pickup_datetime, dropoff_datetime,
         CASE WHEN regexp_full_match(trim(pulocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid) AS INTEGER) END AS pu, CASE WHEN regexp_full_match(trim(dolocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(dolocationid) AS INTEGER) END AS du
  FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
), z AS (SELECT * FROM taxi_zones WHERE borough <> 'Unknown'),
d AS (
  SELECT year(pickup_datetime)::INTEGER AS year, month(pickup_datetime)::INTEGER AS month, pu, du,
         pz.borough AS pickup_borough, pz.zone AS pickup_zone, dz.borough AS dropoff_borough,
         dz.zone AS dropoff_zone, date_diff('second', pickup_datetime, dropoff_datetime) AS trip_duration
  FROM s JOIN z pz ON s.pu = pz.locationid JOIN z dz ON s.du = dz.locationid
)
SELECT DISTINCT year, month, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
       trip_duration_p90
FROM (
  SELECT year, month, pu, du, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
         quantile_cont(CAST(trip_duration AS DOUBLE), 0.9) AS trip_duration_p90
  FROM d GROUP BY ALL
)
