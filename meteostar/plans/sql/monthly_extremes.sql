WITH obs AS (
    SELECT city_id, strftime(obs_date, '%Y-%m') AS year_month, temperature,
        obs_date + CAST(obs_time AS TIME) AS obs_at
    FROM loaded_observations WHERE temperature IS NOT NULL
),
bounds AS (
    SELECT *, max(temperature) OVER (PARTITION BY city_id, year_month) AS mx,
        min(temperature) OVER (PARTITION BY city_id, year_month) AS mn
    FROM obs
)
SELECT city_id, year_month,
    max(temperature) AS max_temperature,
    min(obs_at) FILTER (WHERE temperature = mx) AS max_at,
    min(temperature) AS min_temperature,
    min(obs_at) FILTER (WHERE temperature = mn) AS min_at
FROM bounds
GROUP BY city_id, year_month
