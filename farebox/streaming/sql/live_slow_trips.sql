WITH history AS (
  SELECT TRY_CAST(PULocationID AS INTEGER) AS zone, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 AS s, trip_distance FROM yellow_trips
  UNION ALL
  SELECT TRY_CAST(PULocationID AS INTEGER), date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime) / 1e6, trip_distance FROM green_trips
), usual AS (
  SELECT zone, quantile_cont(s / trip_distance, 0.9) AS usual_pace_p90 FROM history
  WHERE s > 0 AND trip_distance > 0 AND zone IS NOT NULL GROUP BY zone
), m AS ({{decode_trip_messages}}), p AS (
  SELECT *, date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime) / 1e6 AS s FROM m
)
SELECT msg_id, PULocationID, DOLocationID, lpep_dropoff_datetime, s / trip_distance AS pace, usual_pace_p90
FROM p JOIN usual ON PULocationID = zone WHERE s > 0 AND trip_distance > 0 AND s / trip_distance > usual_pace_p90
