WITH {{staged}},
added AS (
    SELECT s.*, row_number() OVER (
        PARTITION BY city_id, obs_date, obs_time
        ORDER BY batch_id, temperature NULLS LAST, pressure NULLS LAST, humidity NULLS LAST,
                 wind_speed NULLS LAST, wind_deg NULLS LAST, rain_1h NULLS LAST) AS rn
    FROM staged s ANTI JOIN loaded_observations USING (city_id, obs_date, obs_time)
),
facts AS (
    SELECT city_id, obs_date, obs_time, temperature, wind_speed, rain_1h FROM loaded_observations
    UNION ALL
    SELECT city_id, obs_date, obs_time, temperature, wind_speed, rain_1h FROM added WHERE rn = 1
),
rain AS (
    SELECT city_id, obs_date, sum(mm) AS rain_mm, count(*) AS hours_observed
    FROM (SELECT city_id, obs_date, left(obs_time, 2) AS hour, max(coalesce(rain_1h, 0)) AS mm FROM facts GROUP BY ALL)
    GROUP BY ALL
),
days AS (
    SELECT city_id, obs_date, count(*) AS n_obs, count(temperature) AS n_temperature, sum(temperature) AS sum_temperature,
           min(temperature) AS min_temperature, max(temperature) AS max_temperature,
           count(wind_speed) AS n_wind_speed, sum(wind_speed) AS sum_wind_speed
    FROM facts GROUP BY ALL
)
SELECT * FROM days JOIN rain USING (city_id, obs_date)
