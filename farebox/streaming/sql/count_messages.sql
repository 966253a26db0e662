SELECT topic, count(*)::BIGINT AS messages FROM (
  SELECT topic FROM trip_messages UNION ALL SELECT topic FROM test_messages
) GROUP BY topic
