WITH green AS ({{stg_green_trips}})
SELECT tripid, pickup_datetime FROM green
WHERE pickup_datetime >= CAST(current_date - INTERVAL 30 DAY AS TIMESTAMP)
