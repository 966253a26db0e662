WITH green AS ({{stg_green_trips}}), yellow AS ({{stg_yellow_trips}}), mart AS ({{monthly_zone_revenue}})
SELECT 'stg_green_trips' AS model, 'tripid' AS column_name, count(*) FILTER (WHERE tripid IS NULL)::BIGINT AS failures FROM green
UNION ALL SELECT 'stg_yellow_trips', 'tripid', count(*) FILTER (WHERE tripid IS NULL)::BIGINT FROM yellow
UNION ALL SELECT 'monthly_zone_revenue', 'revenue_monthly_total_amount',
                 count(*) FILTER (WHERE revenue_monthly_total_amount IS NULL)::BIGINT FROM mart
