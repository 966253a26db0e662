WITH s AS ({{session_streaks}})
SELECT * FROM s WHERE trip_streak = (SELECT max(trip_streak) FROM s)
ORDER BY window_start, PULocationID, DOLocationID
