WITH fact AS ({{fact_trips}}),
q AS (
  SELECT year(pickup_datetime)::INTEGER AS year, quarter(pickup_datetime)::INTEGER AS quarter,
         service_type, CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_revenue
  FROM fact GROUP BY 1, 2, 3
), l AS (
  SELECT *, lag(total_revenue) OVER (PARTITION BY service_type, quarter ORDER BY year) AS prev_total_revenue
  FROM q
)
SELECT year, quarter, service_type, total_revenue, prev_total_revenue,
       CASE WHEN prev_total_revenue IS NULL OR prev_total_revenue = 0 THEN 0.0
            ELSE (CAST(total_revenue AS DOUBLE) - CAST(prev_total_revenue AS DOUBLE))
                 / CAST(prev_total_revenue AS DOUBLE) END AS yoy_growth
FROM l
ORDER BY service_type, year, quarter
