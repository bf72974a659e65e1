-- One alert per maximal run of three or more consecutive failed runs of a job.
WITH runs AS (
    SELECT job_name, run_id, started_at, lower(trim(status)) = 'failed' AS failed
    FROM job_runs
    WHERE status IS NOT NULL
), grouped AS (
    SELECT *,
        row_number() OVER (PARTITION BY job_name ORDER BY started_at, run_id)
        - row_number() OVER (PARTITION BY job_name, failed ORDER BY started_at, run_id) AS island
    FROM runs
)
SELECT job_name,
    first(run_id ORDER BY started_at, run_id) AS first_run_id,
    last(run_id ORDER BY started_at, run_id) AS last_run_id,
    min(started_at) AS streak_start,
    max(started_at) AS streak_end,
    count(*) AS failures,
    'failure_streak' AS rule,
    3::BIGINT AS threshold
FROM grouped
WHERE failed
GROUP BY job_name, island
HAVING count(*) >= 3
