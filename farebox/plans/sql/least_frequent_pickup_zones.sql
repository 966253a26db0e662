SELECT z.zone AS zone, count(*)::BIGINT AS trips
FROM yellow_trips t
LEFT JOIN taxi_zones z
  ON CASE WHEN regexp_full_match(trim(t.PULocationID), '[+-]?[0-9]+')
          THEN TRY_CAST(trim(t.PULocationID) AS BIGINT) END = z.locationid
GROUP BY z.zone
ORDER BY trips ASC, zone ASC NULLS LAST
LIMIT 5
