WITH listed AS (SELECT count(*) FILTER (WHERE active)::DOUBLE AS cities FROM locations),
polled AS (
    SELECT coalesce(count(DISTINCT batch_id)::DOUBLE
        / (date_diff('day', min(make_timestamp(epoch_us(fetched_at))::DATE), max(make_timestamp(epoch_us(fetched_at))::DATE)) + 1), 0) AS polls
    FROM weather_responses
),
planned AS (
    SELECT 'fact_weather' AS table_name, cities * polls AS rows_per_day, 36 AS width, cities FROM listed, polled
    UNION ALL SELECT 'dim_calendar', polls, 65, cities FROM listed, polled
    UNION ALL SELECT 'dim_city', 0, 514, cities FROM listed, polled
)
SELECT table_name, rows_per_day, rows_per_day * width AS daily_bytes, rows_per_day * width * 30 AS monthly_bytes,
    rows_per_day * width * 365 AS yearly_bytes,
    CASE table_name WHEN 'dim_city' THEN cities * width ELSE rows_per_day * width * 3650 END AS planned_bytes
FROM planned
