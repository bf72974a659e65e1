-- Error and interval coverage of stored forecasts per counter and nested horizon.
WITH rows_ AS (
    SELECT DISTINCT counter_id, terminal, "timestamp", passenger_count
    FROM traffic_history
    WHERE "timestamp" IS NOT NULL
), hours AS (
    SELECT counter_id, date_trunc('hour', "timestamp") AS ds,
        avg(passenger_count)::DOUBLE AS y, count(*) AS n
    FROM rows_ GROUP BY counter_id, date_trunc('hour', "timestamp")
), forecasts AS (
    SELECT DISTINCT run_ts, counter_id, "timestamp",
        CASE WHEN NOT isnan(forecast) THEN forecast END AS forecast,
        CASE WHEN NOT isnan(lower_bound) THEN lower_bound END AS lower_bound,
        CASE WHEN NOT isnan(upper_bound) THEN upper_bound END AS upper_bound
    FROM forecast_fact
), scored AS (
    SELECT f.*, h.y, z.horizon, h.y - f.forecast AS missed
    FROM forecasts f
    JOIN (VALUES ('short', 24), ('medium', 72), ('long', 168)) z(horizon, upto)
        ON epoch_us(f."timestamp") - epoch_us(f.run_ts) BETWEEN 1 AND upto * 3600000000
    LEFT JOIN hours h ON h.counter_id = f.counter_id AND h.ds = date_trunc('hour', f."timestamp")
)
SELECT counter_id, horizon, count(DISTINCT run_ts) FILTER (WHERE missed IS NOT NULL) AS runs, count(missed) AS scored,
    avg(abs(missed)) AS mae, median(abs(missed)) AS median_error, avg(missed) AS bias,
    avg((y BETWEEN lower_bound AND upper_bound)::INT) FILTER (WHERE y IS NOT NULL AND lower_bound IS NOT NULL AND upper_bound IS NOT NULL) AS coverage
FROM scored GROUP BY counter_id, horizon
