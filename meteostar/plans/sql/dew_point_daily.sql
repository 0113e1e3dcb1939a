WITH used AS (
    SELECT city_id, obs_date,
        CASE WHEN temperature BETWEEN -45 AND 60 AND humidity BETWEEN 1 AND 100
            THEN ln(humidity / 100.0::DOUBLE) + 17.62 * temperature::DOUBLE / (243.12 + temperature::DOUBLE) END AS g
    FROM loaded_observations
)
SELECT city_id, obs_date, count(g) AS n_obs, avg(243.12::DOUBLE * g / (17.62::DOUBLE - g)) AS mean_dew_point
FROM used GROUP BY ALL
