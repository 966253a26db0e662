WITH b AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month,
         upper(trim(dispatching_base_num)) AS base, count(*)::BIGINT AS trips
  FROM fhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY 1, 2
)
SELECT month, base, trips, trips / sum(trips) OVER (PARTITION BY month) AS share FROM b
