-- Hours per job that succeeded, failed, were missed or ended late, and run times.
WITH runs AS (
    SELECT job_name, date_trunc('hour', started_at) AS hour, ended_at, coalesce(lower(trim(status)) = 'succeeded', false) AS ok,
        (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS minutes
    FROM job_runs
), hours AS (
    SELECT job_name, hour, bool_or(ok) AS ok, min(ended_at) FILTER (WHERE ok) AS done FROM runs GROUP BY job_name, hour
), grid AS (
    SELECT job_name, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM hours GROUP BY job_name
), counted AS (
    SELECT g.job_name, count(*) AS hours, count(*) FILTER (WHERE h.ok) AS succeeded_hours, count(*) FILTER (WHERE NOT h.ok) AS failed_hours,
        count(*) FILTER (WHERE h.hour IS NULL) AS missed_hours, count(*) FILTER (WHERE h.done > h.hour + INTERVAL 30 MINUTE) AS late_hours
    FROM grid g LEFT JOIN hours h ON h.job_name = g.job_name AND h.hour = g.hour
    GROUP BY g.job_name
)
SELECT c.*, t.median_minutes, t.max_minutes
FROM counted c JOIN (SELECT job_name, median(minutes) AS median_minutes, max(minutes) AS max_minutes FROM runs GROUP BY job_name) t ON t.job_name = c.job_name
