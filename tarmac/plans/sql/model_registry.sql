-- Stored models with their span and age, and whether each is its counter's latest good one.
SELECT model_id, counter_id, status, trained_at, first_ds, last_ds,
    (epoch(last_ds) - epoch(first_ds))::BIGINT // 3600 + 1 AS span_hours, n_rows, sigma,
    (epoch_us(TIMESTAMPTZ '2026-07-02 00:00:00Z') - epoch_us(trained_at)) / 3600000000.0 AS age_hours,
    coalesce(status = 'ok' AND trained_at IS NOT NULL AND row_number() OVER (
        PARTITION BY counter_id ORDER BY coalesce(status = 'ok' AND trained_at IS NOT NULL, false) DESC, trained_at DESC, model_id DESC) = 1, false) AS in_force
FROM forecast_models
