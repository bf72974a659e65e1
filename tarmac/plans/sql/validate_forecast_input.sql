-- Per counter: the forecast-input rules over all its rows (nulls and repeats included), failed rules in fixed order.
WITH counts AS (
    SELECT counter_id, count(*) AS n,
        count(*) FILTER (WHERE "timestamp" IS NULL) AS null_times,
        count(*) FILTER (WHERE passenger_count IS NULL) AS null_metric,
        count(passenger_count) AS numeric_rows,
        count(*) FILTER (WHERE passenger_count < 0) AS negatives,
        count(*) FILTER (WHERE passenger_count > 100000) AS large
    FROM traffic_history GROUP BY counter_id
), checked AS (
    SELECT *, list_filter([
        CASE WHEN n < 720 THEN 'rows' END,
        CASE WHEN null_times > 0.01 * n THEN 'null_times' END,
        CASE WHEN null_metric > 0.05 * n THEN 'null_metric' END,
        CASE WHEN numeric_rows < 0.95 * n THEN 'numeric_share' END,
        CASE WHEN negatives > 0 THEN 'negative' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM counts
)
SELECT counter_id, n::BIGINT AS n, len(issues) = 0 AS is_valid, issues, large > 0 AS large_values
FROM checked
