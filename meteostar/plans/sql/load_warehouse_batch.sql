WITH {{staged}},
unseen_keys AS (
    SELECT DISTINCT city_id, obs_date, obs_time FROM staged s
    WHERE NOT EXISTS (SELECT 1 FROM loaded_observations f
                      WHERE f.city_id = s.city_id AND f.obs_date = s.obs_date AND f.obs_time = s.obs_time)
),
new_instants AS (
    SELECT DISTINCT obs_date, obs_time FROM staged
    EXCEPT SELECT obs_date, obs_time FROM loaded_observations
)
SELECT
    (SELECT count(DISTINCT request_id) FROM weather_responses) AS requests,
    (SELECT count(*) FROM staged) AS staged,
    (SELECT count(*) FROM classified WHERE reason IS NOT NULL) AS rejected,
    (SELECT count(DISTINCT city_id) FROM staged WHERE city_id NOT IN (SELECT city_id FROM loaded_cities WHERE city_id IS NOT NULL)) AS new_cities,
    (SELECT count(*) FROM new_instants) AS new_calendar_rows,
    (SELECT count(*) FROM unseen_keys) AS new_facts,
    (SELECT count(DISTINCT request_id) FROM weather_responses)
        + (SELECT count(*) FROM (SELECT DISTINCT run_id, task_id, try_number FROM task_runs)) AS log_rows
