WITH fact AS ({{fact_trips}})
SELECT pickup_borough, dropoff_borough, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month,
       service_type, count(*)::BIGINT AS trips, CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount
FROM fact GROUP BY 1, 2, 3, 4
