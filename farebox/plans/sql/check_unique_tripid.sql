WITH green AS ({{stg_green_trips}}), yellow AS ({{stg_yellow_trips}})
SELECT 'stg_green_trips' AS model, tripid, count(*)::BIGINT AS n_records FROM green
WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1
UNION ALL
SELECT 'stg_yellow_trips', tripid, count(*)::BIGINT FROM yellow
WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1
