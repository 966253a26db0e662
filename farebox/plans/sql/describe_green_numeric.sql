SELECT 'passenger_count' AS column_name, count(passenger_count)::BIGINT AS count, avg(CAST(passenger_count AS DOUBLE)) AS mean,
       stddev_samp(CAST(passenger_count AS DOUBLE)) AS std, min(CAST(passenger_count AS DOUBLE)) AS min, quantile_cont(CAST(passenger_count AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(passenger_count AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(passenger_count AS DOUBLE), 0.75) AS p75, max(CAST(passenger_count AS DOUBLE)) AS max
FROM green_trips
UNION ALL
SELECT 'trip_distance' AS column_name, count(trip_distance)::BIGINT AS count, avg(CAST(trip_distance AS DOUBLE)) AS mean,
       stddev_samp(CAST(trip_distance AS DOUBLE)) AS std, min(CAST(trip_distance AS DOUBLE)) AS min, quantile_cont(CAST(trip_distance AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(trip_distance AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(trip_distance AS DOUBLE), 0.75) AS p75, max(CAST(trip_distance AS DOUBLE)) AS max
FROM green_trips
UNION ALL
SELECT 'fare_amount' AS column_name, count(fare_amount)::BIGINT AS count, avg(CAST(fare_amount AS DOUBLE)) AS mean,
       stddev_samp(CAST(fare_amount AS DOUBLE)) AS std, min(CAST(fare_amount AS DOUBLE)) AS min, quantile_cont(CAST(fare_amount AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(fare_amount AS DOUBLE), 0.75) AS p75, max(CAST(fare_amount AS DOUBLE)) AS max
FROM green_trips
UNION ALL
SELECT 'extra' AS column_name, count(extra)::BIGINT AS count, avg(CAST(extra AS DOUBLE)) AS mean,
       stddev_samp(CAST(extra AS DOUBLE)) AS std, min(CAST(extra AS DOUBLE)) AS min, quantile_cont(CAST(extra AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(extra AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(extra AS DOUBLE), 0.75) AS p75, max(CAST(extra AS DOUBLE)) AS max
FROM green_trips
UNION ALL
SELECT 'mta_tax' AS column_name, count(mta_tax)::BIGINT AS count, avg(CAST(mta_tax AS DOUBLE)) AS mean,
       stddev_samp(CAST(mta_tax AS DOUBLE)) AS std, min(CAST(mta_tax AS DOUBLE)) AS min, quantile_cont(CAST(mta_tax AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(mta_tax AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(mta_tax AS DOUBLE), 0.75) AS p75, max(CAST(mta_tax AS DOUBLE)) AS max
FROM green_trips
UNION ALL
SELECT 'tip_amount' AS column_name, count(tip_amount)::BIGINT AS count, avg(CAST(tip_amount AS DOUBLE)) AS mean,
       stddev_samp(CAST(tip_amount AS DOUBLE)) AS std, min(CAST(tip_amount AS DOUBLE)) AS min, quantile_cont(CAST(tip_amount AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(tip_amount AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(tip_amount AS DOUBLE), 0.75) AS p75, max(CAST(tip_amount AS DOUBLE)) AS max
FROM green_trips
UNION ALL
SELECT 'tolls_amount' AS column_name, count(tolls_amount)::BIGINT AS count, avg(CAST(tolls_amount AS DOUBLE)) AS mean,
       stddev_samp(CAST(tolls_amount AS DOUBLE)) AS std, min(CAST(tolls_amount AS DOUBLE)) AS min, quantile_cont(CAST(tolls_amount AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(tolls_amount AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(tolls_amount AS DOUBLE), 0.75) AS p75, max(CAST(tolls_amount AS DOUBLE)) AS max
FROM green_trips
UNION ALL
SELECT 'ehail_fee' AS column_name, count(ehail_fee)::BIGINT AS count, avg(CAST(ehail_fee AS DOUBLE)) AS mean,
       stddev_samp(CAST(ehail_fee AS DOUBLE)) AS std, min(CAST(ehail_fee AS DOUBLE)) AS min, quantile_cont(CAST(ehail_fee AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(ehail_fee AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(ehail_fee AS DOUBLE), 0.75) AS p75, max(CAST(ehail_fee AS DOUBLE)) AS max
FROM green_trips
UNION ALL
SELECT 'improvement_surcharge' AS column_name, count(improvement_surcharge)::BIGINT AS count, avg(CAST(improvement_surcharge AS DOUBLE)) AS mean,
       stddev_samp(CAST(improvement_surcharge AS DOUBLE)) AS std, min(CAST(improvement_surcharge AS DOUBLE)) AS min, quantile_cont(CAST(improvement_surcharge AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(improvement_surcharge AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(improvement_surcharge AS DOUBLE), 0.75) AS p75, max(CAST(improvement_surcharge AS DOUBLE)) AS max
FROM green_trips
UNION ALL
SELECT 'total_amount' AS column_name, count(total_amount)::BIGINT AS count, avg(CAST(total_amount AS DOUBLE)) AS mean,
       stddev_samp(CAST(total_amount AS DOUBLE)) AS std, min(CAST(total_amount AS DOUBLE)) AS min, quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(total_amount AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS p75, max(CAST(total_amount AS DOUBLE)) AS max
FROM green_trips
UNION ALL
SELECT 'payment_type' AS column_name, count(payment_type)::BIGINT AS count, avg(CAST(payment_type AS DOUBLE)) AS mean,
       stddev_samp(CAST(payment_type AS DOUBLE)) AS std, min(CAST(payment_type AS DOUBLE)) AS min, quantile_cont(CAST(payment_type AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(payment_type AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(payment_type AS DOUBLE), 0.75) AS p75, max(CAST(payment_type AS DOUBLE)) AS max
FROM green_trips
UNION ALL
SELECT 'trip_type' AS column_name, count(trip_type)::BIGINT AS count, avg(CAST(trip_type AS DOUBLE)) AS mean,
       stddev_samp(CAST(trip_type AS DOUBLE)) AS std, min(CAST(trip_type AS DOUBLE)) AS min, quantile_cont(CAST(trip_type AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(trip_type AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(trip_type AS DOUBLE), 0.75) AS p75, max(CAST(trip_type AS DOUBLE)) AS max
FROM green_trips
UNION ALL
SELECT 'congestion_surcharge' AS column_name, count(congestion_surcharge)::BIGINT AS count, avg(CAST(congestion_surcharge AS DOUBLE)) AS mean,
       stddev_samp(CAST(congestion_surcharge AS DOUBLE)) AS std, min(CAST(congestion_surcharge AS DOUBLE)) AS min, quantile_cont(CAST(congestion_surcharge AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(congestion_surcharge AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(congestion_surcharge AS DOUBLE), 0.75) AS p75, max(CAST(congestion_surcharge AS DOUBLE)) AS max
FROM green_trips
