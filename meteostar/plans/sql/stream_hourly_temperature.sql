WITH {{staged}}
SELECT city_id, date_trunc('hour', observed_at) AS hour_start, count(temperature) AS n_obs,
    sum(temperature)::DOUBLE / count(temperature) AS mean_temperature
FROM staged GROUP BY ALL
