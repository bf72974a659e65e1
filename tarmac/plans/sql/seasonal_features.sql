-- Fourier seasonality terms per counter hour: daily, weekly and yearly (sin, cos) pairs of the hourly series.
WITH rows_ AS (
    SELECT DISTINCT counter_id, terminal, "timestamp", passenger_count
    FROM traffic_history
    WHERE "timestamp" IS NOT NULL
), hours AS (
    SELECT counter_id, date_trunc('hour', "timestamp") AS ds,
        avg(passenger_count)::DOUBLE AS y, count(*) AS n
    FROM rows_ GROUP BY counter_id, date_trunc('hour', "timestamp")
), spans AS (
    SELECT counter_id, min(ds) AS first_ds, max(ds) AS last_ds FROM hours GROUP BY counter_id
), grid AS (
    SELECT counter_id, unnest(generate_series(first_ds, last_ds, INTERVAL 1 HOUR)) AS ds FROM spans
), flagged AS (
    SELECT counter_id, epoch(last_ds) - epoch(first_ds) >= 730 * 86400 AS yearly_on FROM spans
), terms AS (
    SELECT g.counter_id, g.ds::TIMESTAMP AS ds, epoch(g.ds) / 86400.0 AS d, f.yearly_on
    FROM grid g JOIN flagged f USING (counter_id)
)
SELECT counter_id, ds,
    flatten(list_transform(range(1, 5), lambda k: [sin(d * (2 * pi() * k / 1.0)), cos(d * (2 * pi() * k / 1.0))])) AS daily,
    flatten(list_transform(range(1, 4), lambda k: [sin(d * (2 * pi() * k / 7.0)), cos(d * (2 * pi() * k / 7.0))])) AS weekly,
    CASE WHEN yearly_on
         THEN flatten(list_transform(range(1, 11), lambda k: [sin(d * (2 * pi() * k / 365.25)), cos(d * (2 * pi() * k / 365.25))]))
         ELSE list_transform(range(20), lambda k: 0.0::DOUBLE)
    END AS yearly
FROM terms
