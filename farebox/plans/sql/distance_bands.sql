WITH t AS (
  SELECT trip_distance AS d FROM green_trips
  WHERE lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND lpep_pickup_datetime < TIMESTAMP '2019-11-01'
    AND lpep_dropoff_datetime >= TIMESTAMP '2019-10-01' AND lpep_dropoff_datetime < TIMESTAMP '2019-11-01'
)
SELECT 'up to 1' AS band, count(*) FILTER (WHERE d <= 1)::BIGINT AS trips FROM t
UNION ALL SELECT '1 to 3', count(*) FILTER (WHERE d > 1 AND d <= 3)::BIGINT FROM t
UNION ALL SELECT '3 to 7', count(*) FILTER (WHERE d > 3 AND d <= 7)::BIGINT FROM t
UNION ALL SELECT '7 to 10', count(*) FILTER (WHERE d > 7 AND d <= 10)::BIGINT FROM t
UNION ALL SELECT 'over 10', count(*) FILTER (WHERE d > 10)::BIGINT FROM t
