SELECT city_id, obs_date, count(temperature) AS n_obs,
    max(temperature) AS max_temperature, min(temperature) AS min_temperature,
    CAST(max(temperature) - min(temperature) AS DECIMAL(6,2)) AS amplitude
FROM loaded_observations
GROUP BY city_id, obs_date
