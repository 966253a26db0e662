SELECT z.zone AS zone, sum(t.total_amount) AS total_amount
FROM green_trips t
JOIN taxi_zones z
  ON CASE WHEN regexp_full_match(trim(t.PULocationID), '[+-]?[0-9]+')
          THEN TRY_CAST(trim(t.PULocationID) AS BIGINT) END = z.locationid
WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '2019-10-18'
GROUP BY z.zone
HAVING sum(t.total_amount) > 20.0
ORDER BY total_amount DESC, zone
