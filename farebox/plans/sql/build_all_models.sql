SELECT 'dim_zones' AS model, 'table' AS kind, (SELECT count(*) FROM ({{dim_zones}}))::BIGINT AS rows
UNION ALL SELECT 'stg_green_trips', 'view', (SELECT count(*) FROM ({{stg_green_trips}}))::BIGINT
UNION ALL SELECT 'stg_yellow_trips', 'view', (SELECT count(*) FROM ({{stg_yellow_trips}}))::BIGINT
UNION ALL SELECT 'stg_fhv_trips', 'view', (SELECT count(*) FROM ({{stg_fhv_trips}}))::BIGINT
UNION ALL SELECT 'fact_trips', 'table', (SELECT count(*) FROM ({{fact_trips}}))::BIGINT
UNION ALL SELECT 'dim_fhv_trips', 'table', (SELECT count(*) FROM ({{dim_fhv_trips}}))::BIGINT
UNION ALL SELECT 'monthly_zone_revenue', 'table', (SELECT count(*) FROM ({{monthly_zone_revenue}}))::BIGINT
UNION ALL SELECT 'quarterly_revenue_growth', 'table', (SELECT count(*) FROM ({{quarterly_revenue_growth}}))::BIGINT
UNION ALL SELECT 'monthly_fare_percentiles', 'table', (SELECT count(*) FROM ({{monthly_fare_percentiles}}))::BIGINT
UNION ALL SELECT 'fhv_zone_traveltime_p90', 'table', (SELECT count(*) FROM ({{fhv_zone_traveltime_p90}}))::BIGINT
