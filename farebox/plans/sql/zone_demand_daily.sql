WITH trips AS (
  SELECT 'y' AS s, p, z FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime AS p, tpep_dropoff_datetime, PULocationID AS z, DOLocationID FROM yellow_trips)
  UNION ALL SELECT 'g', p, z FROM (SELECT DISTINCT VendorID, lpep_pickup_datetime AS p, lpep_dropoff_datetime, PULocationID AS z, DOLocationID FROM green_trips)
  UNION ALL SELECT 'f', p, z FROM (SELECT DISTINCT dispatching_base_num, pickup_datetime AS p, dropoff_datetime, pulocationid AS z, dolocationid FROM fhv_trips)),
n AS (SELECT CAST(p AS DATE) AS day, TRY_CAST(z AS BIGINT) AS locationid, count(*) FILTER (s = 'y') AS yellow,
             count(*) FILTER (s = 'g') AS green, count(*) FILTER (s = 'f') AS for_hire FROM trips GROUP BY 1, 2),
days AS (SELECT CAST(d AS DATE) AS day, locationid, borough, zone
         FROM taxi_zones, range(TIMESTAMP '2019-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 DAY) AS r(d)),
filled AS (SELECT day, locationid, borough, zone, coalesce(yellow, 0) AS yellow, coalesce(green, 0) AS green,
                  coalesce(for_hire, 0) AS for_hire FROM days LEFT JOIN n USING (day, locationid))
SELECT *, yellow + green + for_hire AS trips,
       avg(yellow + green + for_hire) OVER (PARTITION BY locationid ORDER BY day ROWS 6 PRECEDING) AS trips_7day_mean
FROM filled
