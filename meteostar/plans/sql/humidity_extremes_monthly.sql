WITH obs AS (
    SELECT city_id, strftime(obs_date, '%Y-%m') AS year_month, humidity,
        obs_date + CAST(obs_time AS TIME) AS obs_at
    FROM loaded_observations WHERE humidity BETWEEN 0 AND 100
),
bounds AS (
    SELECT *, max(humidity) OVER (PARTITION BY city_id, year_month) AS mx,
        min(humidity) OVER (PARTITION BY city_id, year_month) AS mn
    FROM obs
)
SELECT city_id, year_month,
    max(humidity) AS max_humidity,
    min(obs_at) FILTER (WHERE humidity = mx) AS max_at,
    min(humidity) AS min_humidity,
    min(obs_at) FILTER (WHERE humidity = mn) AS min_at
FROM bounds
GROUP BY city_id, year_month
