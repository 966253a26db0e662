WITH t AS (
  SELECT 'Yellow' AS service_type, VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         PULocationID, DOLocationID, source_file, max(total_amount) AS total FROM yellow_trips GROUP BY ALL
  UNION ALL
  SELECT 'Green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
         PULocationID, DOLocationID, source_file, max(total_amount) FROM green_trips GROUP BY ALL),
r AS (SELECT *, row_number() OVER (w ORDER BY source_file) AS i, row_number() OVER (w ORDER BY source_file DESC) AS j
      FROM t WINDOW w AS (PARTITION BY service_type, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID))
SELECT a.service_type, a.VendorID, a.pickup_datetime, a.dropoff_datetime, a.PULocationID, a.DOLocationID,
       a.source_file AS first_file, b.source_file AS last_file, a.total AS first_total_amount, b.total AS last_total_amount,
       round(b.total - a.total, 2) AS change
FROM r a JOIN r b ON a.service_type = b.service_type AND a.VendorID IS NOT DISTINCT FROM b.VendorID
  AND a.pickup_datetime = b.pickup_datetime AND a.dropoff_datetime = b.dropoff_datetime
  AND a.PULocationID IS NOT DISTINCT FROM b.PULocationID AND a.DOLocationID IS NOT DISTINCT FROM b.DOLocationID
WHERE a.i = 1 AND b.j = 1 AND a.source_file <> b.source_file AND a.total IS DISTINCT FROM b.total
