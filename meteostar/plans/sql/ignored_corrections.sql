WITH {{staged}}
SELECT s.request_id, s.city_id, s.obs_date, s.obs_time, s.temperature, s.pressure, s.humidity,
    s.wind_speed, s.wind_deg, s.rain_1h
FROM staged s
WHERE EXISTS (SELECT 1 FROM loaded_observations f
              WHERE f.city_id = s.city_id AND f.obs_date = s.obs_date AND f.obs_time = s.obs_time)
  AND NOT EXISTS (SELECT 1 FROM loaded_observations f
              WHERE f.city_id = s.city_id AND f.obs_date = s.obs_date AND f.obs_time = s.obs_time
                AND f.temperature IS NOT DISTINCT FROM s.temperature
                AND f.pressure IS NOT DISTINCT FROM s.pressure
                AND f.humidity IS NOT DISTINCT FROM s.humidity
                AND f.wind_speed IS NOT DISTINCT FROM s.wind_speed
                AND f.wind_deg IS NOT DISTINCT FROM s.wind_deg
                AND f.rain_1h IS NOT DISTINCT FROM s.rain_1h)
