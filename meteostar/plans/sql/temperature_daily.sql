SELECT city_id, obs_date, count(temperature) AS n_obs,
    sum(temperature)::DOUBLE / count(temperature) AS mean_temperature
FROM loaded_observations
GROUP BY city_id, obs_date
