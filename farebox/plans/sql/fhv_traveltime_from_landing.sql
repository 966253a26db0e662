WITH lines AS (
  SELECT regexp_extract_all(decode(line, 'ignore') || ',', '("[^"]*"|[^,"]*)+,') AS f
  FROM landing_lines WHERE line_no > 1 AND trim(decode(line, 'ignore')) <> ''
), fields AS (
  SELECT list_transform(f, lambda x: nullif(trim(x[:-2], '"'), '')) AS f FROM lines WHERE len(f) = 7
), fhv_trips AS (
  SELECT f[1] AS dispatching_base_num, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
         try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS dropoff_datetime, f[4] AS pulocationid, f[5] AS dolocationid
  FROM fields WHERE try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT * FROM (
{{fhv_zone_traveltime_p90}}
)
