WITH t AS (
  SELECT 'Yellow' AS service_type, VendorID, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d,
         PULocationID, DOLocationID, source_file, max(total_amount) AS total FROM yellow_trips GROUP BY ALL
  UNION ALL
  SELECT 'Green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
         PULocationID, DOLocationID, source_file, max(total_amount) FROM green_trips GROUP BY ALL
), e AS (
  SELECT service_type, p, count(*) AS files, list(total ORDER BY source_file) AS totals
  FROM t GROUP BY service_type, VendorID, p, d, PULocationID, DOLocationID
)
SELECT service_type, CAST(date_trunc('month', p) AS DATE) AS revenue_month, count(*) AS trips,
       count(*) FILTER (files > 1 AND totals[1] IS DISTINCT FROM totals[-1]) AS restated_trips,
       sum(CAST(totals[1] AS DECIMAL(18,2))) AS first_total_amount, sum(CAST(totals[-1] AS DECIMAL(18,2))) AS last_total_amount,
       sum(CAST(totals[-1] AS DECIMAL(18,2))) - sum(CAST(totals[1] AS DECIMAL(18,2))) AS change
FROM e GROUP BY 1, 2
