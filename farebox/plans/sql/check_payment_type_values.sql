WITH green AS ({{stg_green_trips}}), yellow AS ({{stg_yellow_trips}})
SELECT 'stg_green_trips' AS model, payment_type, count(*)::BIGINT AS failures
FROM green WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY payment_type
UNION ALL
SELECT 'stg_yellow_trips', payment_type, count(*)::BIGINT
FROM yellow WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY payment_type
