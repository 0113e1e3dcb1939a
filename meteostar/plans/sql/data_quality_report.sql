WITH checks AS (
    SELECT 'city_id_not_null' AS check_name, (SELECT count(*) FROM loaded_cities WHERE city_id IS NULL) AS failures
    UNION ALL SELECT 'city_name_not_null', (SELECT count(*) FROM loaded_cities WHERE city_name IS NULL)
    UNION ALL SELECT 'city_id_unique', (SELECT count(*) FROM (SELECT city_id FROM loaded_cities WHERE city_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fact_key_not_null', (SELECT count(*) FROM loaded_observations WHERE city_id IS NULL OR obs_date IS NULL OR obs_time IS NULL)
    UNION ALL SELECT 'fact_key_unique', (SELECT count(*) FROM (SELECT 1 FROM loaded_observations GROUP BY city_id, obs_date, obs_time HAVING count(*) > 1))
    UNION ALL SELECT 'fact_city_exists', (SELECT count(*) FROM loaded_observations WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM loaded_cities WHERE city_id IS NOT NULL))
    UNION ALL SELECT 'log_level_accepted', (SELECT count(*) FROM audit_entries WHERE level IS NOT NULL AND upper(rtrim(level)) NOT IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL'))
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
