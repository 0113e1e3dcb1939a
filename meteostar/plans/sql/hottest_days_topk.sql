WITH days AS (
    SELECT city_id, obs_date, sum(temperature)::DOUBLE / count(temperature) AS mean_temperature
    FROM loaded_observations GROUP BY ALL HAVING count(temperature) > 0
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY mean_temperature DESC, city_id, obs_date) AS INTEGER) AS rank FROM days
)
SELECT r.rank, r.city_id, c.city_name, r.obs_date, r.mean_temperature
FROM ranked r LEFT JOIN loaded_cities c ON r.city_id = c.city_id
WHERE r.rank <= 10
