WITH t AS (
  SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS p, payment_type, total_amount
  FROM (SELECT DISTINCT * EXCLUDE (source_file, congestion_surcharge) FROM yellow_trips)
  UNION ALL SELECT 'Green', lpep_pickup_datetime, payment_type, total_amount
  FROM (SELECT DISTINCT * EXCLUDE (source_file, congestion_surcharge) FROM green_trips)),
m AS (
  SELECT service_type, year(p) || '/Q' || quarter(p) AS year_quarter,
         CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                           WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description,
         count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount
  FROM t GROUP BY 1, 2, 3)
SELECT *, trips / sum(trips) OVER (PARTITION BY service_type, year_quarter) AS trip_share FROM m
