SELECT city_id, obs_date, count(wind_speed) AS n_obs,
    sum(wind_speed)::DOUBLE / count(wind_speed) AS mean_wind_speed
FROM loaded_observations
GROUP BY ALL
