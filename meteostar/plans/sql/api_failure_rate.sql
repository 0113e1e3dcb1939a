WITH requests AS (SELECT DISTINCT request_id, location, status, fetched_at FROM weather_responses)
SELECT location, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS day, count(*) AS requests,
    count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures,
    (count(*) FILTER (WHERE status IS NULL OR status <> 200))::DOUBLE / count(*) AS failure_rate
FROM requests GROUP BY ALL
