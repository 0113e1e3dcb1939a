WITH instants AS (SELECT DISTINCT obs_date, obs_time FROM loaded_observations),
{{calendar}}
SELECT f.city_id, c.city_name, f.obs_date, f.obs_time, f.temperature, f.pressure, f.humidity,
    f.wind_speed, f.wind_deg, f.rain_1h, k.year, k.month, k.day, k.quarter, k.week_of_year,
    k.day_of_week, k.month_name, k.day_name, k.year_month, k.shift
FROM loaded_observations f
JOIN loaded_cities c ON f.city_id = c.city_id
JOIN calendar k ON f.obs_date = k.obs_date AND f.obs_time = k.obs_time
