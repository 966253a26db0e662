SELECT dispatching_base_num, pickup_datetime, dropoff_datetime,
       CASE WHEN regexp_full_match(trim(pulocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid) AS INTEGER) END AS pickup_locationid,
       CASE WHEN regexp_full_match(trim(dolocationid), '[+-]?[0-9]+') THEN TRY_CAST(trim(dolocationid) AS INTEGER) END AS dropoff_locationid,
       sr_flag, affiliated_base_number
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
