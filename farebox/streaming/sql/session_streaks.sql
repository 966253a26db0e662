WITH m AS (
  SELECT msg_value FROM trip_messages
  WHERE CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END
), e AS (
  SELECT try_strptime(json_extract_string(msg_value, '$.lpep_dropoff_datetime'), '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN regexp_full_match(json_extract_string(msg_value, '$.PULocationID'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(msg_value, '$.PULocationID') AS INTEGER) END AS pu,
         CASE WHEN regexp_full_match(json_extract_string(msg_value, '$.DOLocationID'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(msg_value, '$.DOLocationID') AS INTEGER) END AS du
  FROM m
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS starts
  FROM e WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY pu, du ORDER BY ts)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY pu, du ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
  FROM g
)
SELECT min(ts) AS window_start, max(ts) + INTERVAL 5 MINUTE AS window_end, pu AS PULocationID,
       du AS DOLocationID, count(pu)::BIGINT AS trip_streak
FROM s GROUP BY pu, du, session
