WITH {{staged}},
cities AS (
    SELECT city_id FROM loaded_cities
    UNION ALL
    SELECT DISTINCT city_id FROM staged WHERE city_id NOT IN (SELECT city_id FROM loaded_cities)
),
instants AS (
    SELECT obs_date, obs_time FROM loaded_observations UNION SELECT obs_date, obs_time FROM staged
),
facts AS (
    SELECT city_id, obs_date, obs_time FROM loaded_observations
    UNION ALL
    (SELECT city_id, obs_date, obs_time FROM staged EXCEPT SELECT city_id, obs_date, obs_time FROM loaded_observations)
),
failures AS (
    SELECT 'city_key' AS check_name, (SELECT count(*) FROM cities) AS checked_rows,
           (SELECT count(*) FROM (SELECT count(*) OVER (PARTITION BY city_id) AS n FROM cities) WHERE n > 1) AS failures
    UNION ALL SELECT 'calendar_key', (SELECT count(*) FROM instants), 0
    UNION ALL SELECT 'fact_key', (SELECT count(*) FROM facts),
           (SELECT count(*) FROM (SELECT count(*) OVER (PARTITION BY city_id, obs_date, obs_time) AS n FROM facts) WHERE n > 1)
    UNION ALL SELECT 'fact_city', (SELECT count(*) FROM facts),
           (SELECT count(*) FROM facts WHERE city_id NOT IN (SELECT city_id FROM cities))
    UNION ALL SELECT 'fact_calendar', (SELECT count(*) FROM facts),
           (SELECT count(*) FROM facts ANTI JOIN instants USING (obs_date, obs_time))
)
SELECT *, failures = 0 AS passed FROM failures
