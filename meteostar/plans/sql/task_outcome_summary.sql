WITH att AS (SELECT DISTINCT * FROM task_runs),
finals AS (
    SELECT task_id, run_id, arg_max(coalesce(state = 'success', false), try_number) AS ok FROM att GROUP BY ALL
),
rate AS (SELECT task_id, (count(*) FILTER (WHERE ok))::DOUBLE / count(*) AS final_success_rate FROM finals GROUP BY task_id)
SELECT a.task_id, count(DISTINCT run_id) AS runs, count(*) AS attempts,
    count(*) FILTER (WHERE state = 'success') AS successes,
    count(*) FILTER (WHERE state = 'failed') AS failures,
    count(*) FILTER (WHERE state = 'up_for_retry') AS retries,
    count(*) FILTER (WHERE state = 'skipped') AS skipped,
    count(*) FILTER (WHERE state IS NULL) AS unknown,
    any_value(r.final_success_rate) AS final_success_rate
FROM att a JOIN rate r ON a.task_id = r.task_id
GROUP BY a.task_id
