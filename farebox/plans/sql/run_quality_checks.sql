WITH green AS ({{stg_green_trips}}), yellow AS ({{stg_yellow_trips}}), mart AS ({{monthly_zone_revenue}}),
staged AS (
  SELECT 'stg_green_trips' AS model, tripid, pickup_locationid, dropoff_locationid, payment_type FROM green
  UNION ALL
  SELECT 'stg_yellow_trips', tripid, pickup_locationid, dropoff_locationid, payment_type FROM yellow
),
unique_fail AS (
  SELECT model, count(*) AS failures FROM (
    SELECT model, tripid FROM staged WHERE tripid IS NOT NULL GROUP BY model, tripid HAVING count(*) > 1
  ) GROUP BY model
),
per_model AS (
  SELECT model,
         count(*) FILTER (WHERE tripid IS NULL) AS null_ids,
         count(*) FILTER (WHERE pickup_locationid IS NOT NULL
                          AND pickup_locationid NOT IN (SELECT locationid FROM taxi_zones)) AS pu_bad,
         count(*) FILTER (WHERE dropoff_locationid IS NOT NULL
                          AND dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones)) AS do_bad,
         count(DISTINCT payment_type) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS bad_payments
  FROM staged GROUP BY model
),
tests AS (
  SELECT p.model, 'unique' AS test, 'tripid' AS column_name, 'warn' AS severity,
         coalesce(u.failures, 0) AS failures
  FROM per_model p LEFT JOIN unique_fail u USING (model)
  UNION ALL SELECT model, 'not_null', 'tripid', 'warn', null_ids FROM per_model
  UNION ALL SELECT model, 'relationships', 'pickup_locationid', 'warn', pu_bad FROM per_model
  UNION ALL SELECT model, 'relationships', 'dropoff_locationid',
                   CASE WHEN model = 'stg_green_trips' THEN 'error' ELSE 'warn' END, do_bad FROM per_model
  UNION ALL SELECT model, 'accepted_values', 'payment_type', 'warn', bad_payments FROM per_model
  UNION ALL SELECT 'monthly_zone_revenue', 'not_null', 'revenue_monthly_total_amount', 'error',
                   count(*) FILTER (WHERE revenue_monthly_total_amount IS NULL) FROM mart
)
SELECT model, test, column_name, severity, failures::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM tests
