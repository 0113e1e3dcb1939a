WITH attempts AS (SELECT DISTINCT * FROM task_runs),
last_attempts AS (
    SELECT run_id, coalesce(state IN ('success', 'skipped'), false) AS done FROM attempts
    QUALIFY row_number() OVER (PARTITION BY run_id, task_id ORDER BY try_number DESC) = 1
),
runs AS (
    SELECT run_id, CAST(min(started_at) AT TIME ZONE 'UTC' - INTERVAL 3 HOUR AS DATE) AS day,
        (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 AS seconds,
        (SELECT bool_and(done) FROM last_attempts l WHERE l.run_id = a.run_id) AS complete
    FROM attempts a GROUP BY run_id
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM runs)
SELECT day, count(run_id) AS runs, count(*) FILTER (complete) AS complete_runs,
    count(*) FILTER (complete AND seconds < 600) AS in_time_runs,
    max(seconds) FILTER (complete) AS slowest_seconds,
    count(*) FILTER (complete AND seconds < 600) >= 3 AS met
FROM days LEFT JOIN runs USING (day) GROUP BY day
