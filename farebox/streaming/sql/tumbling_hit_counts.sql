WITH m AS (
  SELECT msg_value FROM test_messages
  WHERE CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END
), e AS (
  SELECT CASE WHEN regexp_full_match(json_extract_string(msg_value, '$.test_data'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(msg_value, '$.test_data') AS INTEGER) END AS test_data,
         make_timestamp(CAST(trunc(TRY_CAST(json_extract_string(msg_value, '$.event_timestamp') AS DECIMAL(38,6))) AS BIGINT) * 1000) AS ts
  FROM m
)
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS event_hour, test_data, count(*)::BIGINT AS num_hits
FROM e WHERE test_data IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
