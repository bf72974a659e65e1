-- Counts whose z-score (population deviation) exceeds 3, with the summary statistics, per counter.
WITH stats AS (
    SELECT counter_id,
        count(passenger_count) AS n,
        avg(passenger_count)::DOUBLE AS mean,
        stddev_samp(passenger_count)::DOUBLE AS std,
        stddev_pop(passenger_count)::DOUBLE AS pop_std,
        min(passenger_count)::DOUBLE AS min,
        max(passenger_count)::DOUBLE AS max
    FROM traffic_history
    GROUP BY counter_id
), flagged AS (
    SELECT s.counter_id,
        count(CASE WHEN s.pop_std > 0 AND abs((h.passenger_count - s.mean) / s.pop_std) > 3.0 THEN 1 END) AS outliers
    FROM stats s LEFT JOIN traffic_history h ON h.counter_id = s.counter_id
    GROUP BY s.counter_id
)
SELECT s.counter_id,
    f.outliers AS outlier_count,
    100.0 * f.outliers / nullif(s.n, 0) AS outlier_percent,
    3.0::DOUBLE AS threshold,
    s.mean, s.std, s.min, s.max
FROM stats s JOIN flagged f ON f.counter_id = s.counter_id
