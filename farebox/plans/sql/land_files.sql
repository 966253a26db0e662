SELECT 'yellow' AS service, source_file AS file_name, count(*)::BIGINT AS rows FROM yellow_trips GROUP BY 2
UNION ALL SELECT 'green', source_file, count(*)::BIGINT FROM green_trips GROUP BY 2
UNION ALL SELECT 'fhv', source_file, count(*)::BIGINT FROM fhv_trips GROUP BY 2
