WITH t AS (
  SELECT zd.zone AS dropoff_zone, g.tip_amount
  FROM green_trips g
  JOIN taxi_zones zp
    ON CASE WHEN regexp_full_match(trim(g.PULocationID), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(g.PULocationID) AS BIGINT) END = zp.locationid
  JOIN taxi_zones zd
    ON CASE WHEN regexp_full_match(trim(g.DOLocationID), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(g.DOLocationID) AS BIGINT) END = zd.locationid
  WHERE zp.zone = 'Quenmoor Park'
    AND g.lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND g.lpep_pickup_datetime < TIMESTAMP '2019-11-01'
)
SELECT DISTINCT dropoff_zone, tip_amount FROM t WHERE tip_amount = (SELECT max(tip_amount) FROM t)
