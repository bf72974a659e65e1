-- Count, mean, sample deviation, minimum and maximum of each counter's non-null counts.
SELECT counter_id,
    count(passenger_count) AS count,
    avg(passenger_count)::DOUBLE AS mean,
    stddev_samp(passenger_count)::DOUBLE AS std,
    min(passenger_count)::DOUBLE AS min,
    max(passenger_count)::DOUBLE AS max
FROM traffic_history
GROUP BY counter_id
