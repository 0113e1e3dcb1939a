WITH {{staged}},
unseen AS (
    SELECT * FROM staged s
    WHERE NOT EXISTS (SELECT 1 FROM loaded_observations f
                      WHERE f.city_id = s.city_id AND f.obs_date = s.obs_date AND f.obs_time = s.obs_time)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city_id, obs_date, obs_time
        ORDER BY temperature NULLS LAST, pressure NULLS LAST, humidity NULLS LAST,
                 wind_speed NULLS LAST, wind_deg NULLS LAST, rain_1h NULLS LAST) AS rn
    FROM unseen
)
SELECT city_id, obs_date, obs_time, temperature, pressure, humidity, wind_speed, wind_deg, rain_1h
FROM ranked WHERE rn = 1
