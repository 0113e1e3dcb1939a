WITH starts AS (
    SELECT *, obs_date::TIMESTAMP AS midnight, TRY_CAST(left(obs_time, 2) AS INTEGER) AS clock_hour
    FROM loaded_observations WHERE obs_date IS NOT NULL
),
periods AS (
    SELECT 'hour' AS grain, midnight + to_hours(clock_hour) AS period_start, * FROM starts WHERE clock_hour IS NOT NULL
    UNION ALL SELECT 'day', midnight, * FROM starts
    UNION ALL SELECT 'week', greatest(midnight - to_days(dayofweek(obs_date)::INTEGER), date_trunc('year', midnight)), * FROM starts
    UNION ALL SELECT 'month', date_trunc('month', midnight), * FROM starts
),
rain AS (
    SELECT grain, period_start, sum(mm) AS mm FROM (
        SELECT grain, period_start, city_id, obs_date, clock_hour, max(coalesce(rain_1h, 0)) AS mm FROM periods GROUP BY ALL
    ) GROUP BY ALL
)
SELECT grain, period_start, count(DISTINCT city_id) AS cities,
    sum(temperature)::DOUBLE / nullif(count(temperature), 0) AS mean_temperature,
    (max(temperature) - min(temperature))::DECIMAL(6,2) AS amplitude,
    sum(wind_speed)::DOUBLE / nullif(count(wind_speed), 0) AS mean_wind_speed,
    any_value(mm)::DOUBLE / count(DISTINCT city_id) AS rain_mm
FROM periods JOIN rain USING (grain, period_start) GROUP BY grain, period_start
