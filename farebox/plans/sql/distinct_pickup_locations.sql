SELECT count(DISTINCT PULocationID)::BIGINT AS distinct_pickup_locations FROM yellow_trips
