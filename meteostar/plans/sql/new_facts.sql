WITH {{staged}}
SELECT s.request_id, s.city_id, s.obs_date, s.obs_time, s.temperature, s.pressure, s.humidity,
    s.wind_speed, s.wind_deg, s.rain_1h
FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM loaded_observations f
                  WHERE f.city_id = s.city_id AND f.obs_date = s.obs_date AND f.obs_time = s.obs_time)
