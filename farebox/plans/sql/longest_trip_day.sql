SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS max_trip_distance
FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) IN (DATE '2019-10-11', DATE '2019-10-24', DATE '2019-10-26', DATE '2019-10-31')
GROUP BY 1
HAVING max(trip_distance) IS NOT NULL
ORDER BY max_trip_distance DESC, pickup_date ASC
LIMIT 1
