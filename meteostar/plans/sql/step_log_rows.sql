WITH att AS (SELECT DISTINCT * FROM task_runs)
SELECT run_id, task_id, try_number, task_id AS name, dag_id AS origin,
    CASE WHEN state = 'success' THEN 1 ELSE 0 END AS code,
    CASE WHEN state = 'success' THEN 'SUCCESS' ELSE 'FAILURE' END AS status_word,
    'Task ' || task_id || ' finished with status ' || CASE WHEN state = 'success' THEN 'SUCCESS' ELSE 'FAILURE' END AS message,
    'INFO' AS level, CAST(0 AS SMALLINT) AS line_number
FROM att
