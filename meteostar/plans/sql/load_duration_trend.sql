WITH att AS (
    SELECT DISTINCT * FROM task_runs WHERE task_id = 'load_warehouse'
),
per_run AS (
    SELECT CAST(make_timestamp(min(epoch_us(started_at))) AS DATE) AS day, run_id,
        count(*) AS attempts,
        sum((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS seconds,
        count(ended_at) AS ended,
        max((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS longest,
        max(try_number) > 1 AS retried
    FROM att GROUP BY run_id
)
SELECT day, count(*) AS runs, CAST(sum(attempts) AS BIGINT) AS attempts,
    sum(seconds) / sum(ended) AS mean_seconds, max(longest) AS max_seconds,
    (count(*) FILTER (WHERE retried))::DOUBLE / count(*) AS retried_share
FROM per_run GROUP BY day
