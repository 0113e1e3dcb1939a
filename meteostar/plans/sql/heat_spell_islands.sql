WITH d AS (
    SELECT city_id, obs_date, max(temperature) AS tmax FROM loaded_observations GROUP BY ALL
),
h AS (
    SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY city_id ORDER BY obs_date) AS INTEGER) AS grp
    FROM d WHERE tmax >= 30
)
SELECT city_id, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INTEGER) AS days,
    max(tmax) AS peak_temperature
FROM h GROUP BY city_id, grp
