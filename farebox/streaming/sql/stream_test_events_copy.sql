SELECT CASE WHEN regexp_full_match(json_extract_string(msg_value, '$.test_data'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(msg_value, '$.test_data') AS INTEGER) END AS test_data,
       make_timestamp(CAST(trunc(TRY_CAST(json_extract_string(msg_value, '$.event_timestamp') AS DECIMAL(38,6))) AS BIGINT) * 1000) AS event_timestamp
FROM test_messages
WHERE CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END
