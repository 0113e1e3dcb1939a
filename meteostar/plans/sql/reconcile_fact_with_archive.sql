WITH {{staged}},
s AS (SELECT city_id, obs_date, obs_time, list(row(temperature, pressure, humidity, wind_speed, wind_deg, rain_1h)::VARCHAR) AS rows FROM staged GROUP BY ALL),
l AS (SELECT city_id, obs_date, obs_time, list(row(temperature, pressure, humidity, wind_speed, wind_deg, rain_1h)::VARCHAR) AS rows FROM loaded_observations GROUP BY ALL)
SELECT city_id, strftime(obs_date, '%Y-%m') AS year_month,
    count(*) FILTER (list_has_any(s.rows, l.rows)) AS agreeing,
    count(*) FILTER (NOT list_has_any(s.rows, l.rows)) AS differing,
    count(*) FILTER (l.rows IS NULL) AS missing,
    count(*) FILTER (s.rows IS NULL) AS unsourced
FROM s FULL JOIN l USING (city_id, obs_date, obs_time)
GROUP BY ALL
