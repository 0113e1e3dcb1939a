WITH hourly AS (
    SELECT city_id, obs_date, substr(obs_time, 1, 2) AS hour, max(coalesce(rain_1h, 0)) AS rain
    FROM loaded_observations GROUP BY ALL
),
days AS (
    SELECT city_id, obs_date, sum(rain) AS rain_mm,
        CASE WHEN sum(rain) >= 1 THEN 'rainy' ELSE 'dry' END AS kind
    FROM hourly GROUP BY ALL
),
runs AS (
    SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY city_id, kind ORDER BY obs_date) AS INTEGER) AS grp
    FROM days
)
SELECT city_id, kind, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INTEGER) AS days,
    CAST(sum(rain_mm) AS DECIMAL(18,2)) AS rain_mm
FROM runs GROUP BY city_id, kind, grp
