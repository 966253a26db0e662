WITH m AS (
  SELECT msg_id, msg_value,
         CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS parsed
  FROM trip_messages
), f AS (
  SELECT msg_id, parsed,
         CASE WHEN parsed THEN json_extract_string(msg_value, '$.lpep_pickup_datetime') END AS pu_t,
         CASE WHEN parsed THEN json_extract_string(msg_value, '$.lpep_dropoff_datetime') END AS do_t,
         CASE WHEN parsed THEN json_extract_string(msg_value, '$.PULocationID') END AS pu,
         CASE WHEN parsed THEN json_extract_string(msg_value, '$.DOLocationID') END AS du,
         CASE WHEN parsed THEN json_extract_string(msg_value, '$.passenger_count') END AS pc,
         CASE WHEN parsed THEN json_extract_string(msg_value, '$.trip_distance') END AS td,
         CASE WHEN parsed THEN json_extract_string(msg_value, '$.tip_amount') END AS tip
  FROM m
)
SELECT msg_id, parsed,
       try_strptime(pu_t, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       try_strptime(do_t, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       CASE WHEN regexp_full_match(pu, '[+-]?[0-9]+') THEN TRY_CAST(pu AS INTEGER) END AS PULocationID,
       CASE WHEN regexp_full_match(du, '[+-]?[0-9]+') THEN TRY_CAST(du AS INTEGER) END AS DOLocationID,
       CASE WHEN regexp_full_match(pc, '[+-]?[0-9]+') THEN TRY_CAST(pc AS INTEGER) END AS passenger_count,
       TRY_CAST(td AS DOUBLE) AS trip_distance,
       TRY_CAST(tip AS DOUBLE) AS tip_amount
FROM f
