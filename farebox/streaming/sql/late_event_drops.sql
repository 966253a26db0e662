WITH m AS (
  SELECT topic, topic_partition, msg_offset, msg_id, 1 AS delay, msg_value FROM test_messages
  UNION ALL
  SELECT topic, topic_partition, msg_offset, msg_id, 5, msg_value FROM trip_messages
), o AS (
  SELECT * EXCLUDE (msg_value), CASE WHEN json_valid(msg_value) THEN msg_value ELSE '{}' END AS v FROM m
), e AS (
  SELECT * EXCLUDE (v), CASE WHEN delay = 1
    THEN make_timestamp(CAST(trunc(TRY_CAST(json_extract_string(v, '$.event_timestamp') AS DECIMAL(38,6))) AS BIGINT) * 1000)
    ELSE try_strptime(json_extract_string(v, '$.lpep_dropoff_datetime'), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM o
), w AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, topic_partition, delay ORDER BY msg_offset
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - to_seconds(delay) AS watermark
  FROM e WHERE ts IS NOT NULL
)
SELECT topic, topic_partition, msg_offset, msg_id, ts AS event_time, watermark,
       (epoch_us(watermark) - epoch_us(ts)) / 1e6 AS seconds_late,
       CASE WHEN delay = 1 THEN date_trunc('minute', ts) + INTERVAL 1 MINUTE ELSE ts + INTERVAL 5 MINUTE END <= watermark AS window_closed
FROM w WHERE ts < watermark
