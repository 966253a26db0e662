WITH trips AS (
  SELECT 'Yellow' AS service_type, p, d FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID, DOLocationID FROM yellow_trips)
  UNION ALL SELECT 'Green', p, d FROM (SELECT DISTINCT VendorID, lpep_pickup_datetime AS p, lpep_dropoff_datetime AS d, PULocationID, DOLocationID FROM green_trips)
  UNION ALL SELECT 'FHV', p, d FROM (SELECT DISTINCT dispatching_base_num, pickup_datetime AS p, dropoff_datetime AS d, pulocationid, dolocationid FROM fhv_trips)
), moments AS (
  SELECT service_type, p AS moment, 1 AS change FROM trips WHERE d > p
  UNION ALL SELECT service_type, d, -1 FROM trips WHERE d > p
  UNION ALL SELECT s, t, 0 FROM (VALUES ('Yellow'), ('Green'), ('FHV')) AS services(s), range(TIMESTAMP '2019-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 DAY) AS r(t)
), running AS (
  SELECT service_type, moment, sum(sum(change)) OVER (PARTITION BY service_type ORDER BY moment) AS n FROM moments GROUP BY service_type, moment
)
SELECT service_type, CAST(moment AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at
FROM running WHERE moment >= TIMESTAMP '2019-01-01' AND moment < TIMESTAMP '2022-01-01' GROUP BY 1, 2
