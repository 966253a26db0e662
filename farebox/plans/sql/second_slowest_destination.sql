WITH p AS ({{fhv_zone_traveltime_p90}}),
r AS (
  SELECT pickup_zone, dropoff_zone, trip_duration_p90,
         rank() OVER (PARTITION BY pickup_zone ORDER BY trip_duration_p90 DESC NULLS LAST) AS rk
  FROM p WHERE year = 2019 AND month = 11
)
SELECT pickup_zone, dropoff_zone, trip_duration_p90 FROM r WHERE rk = 2
