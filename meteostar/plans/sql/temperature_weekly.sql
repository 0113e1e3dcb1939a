SELECT city_id, CAST(year(obs_date) AS INTEGER) AS year,
    CAST((dayofyear(obs_date) + dayofweek(date_trunc('year', obs_date)) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
    count(temperature) AS n_obs,
    sum(temperature)::DOUBLE / count(temperature) AS mean_temperature
FROM loaded_observations
GROUP BY ALL
