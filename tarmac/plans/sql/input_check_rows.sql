-- Each forecast-input check per raw checkpoint series (terminal, checkpoint as sent) as one row.
WITH timed AS (
    SELECT terminal, checkpoint, "timestamp" AS raw, passenger_throughput AS x,
        CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_replace(trim("timestamp"), '(\.\d{6})\d+', '\1')
                  || CASE WHEN regexp_matches(trim("timestamp"), '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
        END AS ts
    FROM checkpoint_metrics
), counts AS (
    SELECT terminal, checkpoint, count(*)::DOUBLE AS n,
        count(*) FILTER (WHERE raw IS NULL) AS null_times,
        count(*) FILTER (WHERE x IS NULL) AS null_metric,
        count(*) FILTER (WHERE raw IS NOT NULL AND trim(raw) <> '' AND ts IS NULL) AS unreadable,
        count(x) AS numeric_rows,
        count(*) FILTER (WHERE x < 0) AS negatives,
        count(*) FILTER (WHERE x > 100000) AS large
    FROM timed GROUP BY terminal, checkpoint
), checks AS (
    SELECT terminal, checkpoint, 'min_rows' AS "check", n AS observed, 720.0 AS threshold, 'error' AS severity, n >= 720 AS passed FROM counts
    UNION ALL SELECT terminal, checkpoint, 'null_times', 100.0 * null_times / n, 1.0, 'error', 100.0 * null_times / n <= 1 FROM counts
    UNION ALL SELECT terminal, checkpoint, 'null_metric', 100.0 * null_metric / n, 5.0, 'error', 100.0 * null_metric / n <= 5 FROM counts
    UNION ALL SELECT terminal, checkpoint, 'time_parse', unreadable::DOUBLE, 0.0, 'error', unreadable = 0 FROM counts
    UNION ALL SELECT terminal, checkpoint, 'numeric_share', 100.0 * numeric_rows / n, 95.0, 'error', 100.0 * numeric_rows / n >= 95 FROM counts
    UNION ALL SELECT terminal, checkpoint, 'negative', negatives::DOUBLE, 0.0, 'error', negatives = 0 FROM counts
    UNION ALL SELECT terminal, checkpoint, 'large_values', large::DOUBLE, 0.0, 'warning', large = 0 FROM counts
)
SELECT * FROM checks
