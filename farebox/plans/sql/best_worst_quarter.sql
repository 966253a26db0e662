WITH q AS ({{quarterly_revenue_growth}}), y AS (SELECT * FROM q WHERE year = 2020)
SELECT service_type,
       arg_max(quarter, (yoy_growth, -quarter)) AS best_quarter, max(yoy_growth) AS best_growth,
       arg_min(quarter, (yoy_growth, quarter)) AS worst_quarter, min(yoy_growth) AS worst_growth
FROM y GROUP BY service_type
