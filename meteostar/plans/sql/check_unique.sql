SELECT city_id, obs_date, obs_time, count(*) AS occurrences,
    count(DISTINCT (temperature, pressure, humidity, wind_speed, wind_deg, rain_1h)) > 1 AS differing
FROM loaded_observations
GROUP BY ALL HAVING count(*) > 1
