SELECT city_id, strftime(obs_date, '%Y-%m') AS year_month, count(temperature) AS n_obs,
    sum(temperature)::DOUBLE / count(temperature) AS mean_temperature
FROM loaded_observations
GROUP BY ALL
