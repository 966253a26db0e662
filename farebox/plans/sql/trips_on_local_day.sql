SELECT count(*)::BIGINT AS trips FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2020-10-15'
