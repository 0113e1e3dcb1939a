WITH temperatures AS (
    SELECT city_id, strftime(obs_date, '%Y-%m') AS year_month, sum(temperature)::DOUBLE / nullif(count(temperature), 0) AS mean_temperature
    FROM loaded_observations GROUP BY ALL
),
hours AS (
    SELECT city_id, obs_date, left(obs_time, 2) AS hour, max(coalesce(rain_1h, 0)) AS rain
    FROM loaded_observations GROUP BY ALL
),
rain AS (
    SELECT city_id, strftime(obs_date, '%Y-%m') AS year_month, sum(rain)::DOUBLE / count(*) AS rain_per_hour
    FROM hours GROUP BY ALL
),
months AS (SELECT * FROM temperatures JOIN rain USING (city_id, year_month))
SELECT m.city_id, any_value(c.city_name) AS city_name, m.year_month, any_value(m.mean_temperature) AS mean_temperature,
    avg(o.mean_temperature) AS normal_temperature, any_value(m.rain_per_hour) AS rain_per_hour,
    avg(o.rain_per_hour) AS normal_rain_per_hour, count(o.city_id) AS other_years
FROM months m
LEFT JOIN months o ON o.city_id = m.city_id AND right(o.year_month, 2) = right(m.year_month, 2) AND o.year_month <> m.year_month
LEFT JOIN (SELECT DISTINCT city_id, city_name FROM loaded_cities) c ON c.city_id = m.city_id
GROUP BY m.city_id, m.year_month
