WITH green AS ({{stg_green_trips}})
SELECT * FROM green ORDER BY tripid LIMIT 100
