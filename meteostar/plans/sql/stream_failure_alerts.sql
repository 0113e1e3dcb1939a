WITH requests AS (SELECT DISTINCT request_id, location, status, fetched_at FROM weather_responses)
SELECT location, to_timestamp((epoch_us(fetched_at) // 3600000000) * 3600) AS window_start,
    count(*) AS failures
FROM requests WHERE status IS NULL OR status <> 200
GROUP BY ALL HAVING count(*) >= 3
