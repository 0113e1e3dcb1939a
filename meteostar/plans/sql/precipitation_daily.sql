WITH hourly AS (
    SELECT city_id, obs_date, substr(obs_time, 1, 2) AS hour, max(coalesce(rain_1h, 0)) AS rain
    FROM loaded_observations GROUP BY ALL
)
SELECT city_id, obs_date, CAST(sum(rain) AS DECIMAL(18,2)) AS rain_mm, count(*) AS hours_observed
FROM hourly GROUP BY ALL
