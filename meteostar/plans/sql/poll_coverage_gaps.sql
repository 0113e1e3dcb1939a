WITH requests AS (SELECT DISTINCT request_id, location, status, fetched_at FROM weather_responses),
per AS (
    SELECT location, count(*) AS requests, count(*) FILTER (WHERE status = 200) AS successes,
        min(fetched_at) FILTER (WHERE status = 200) AS first_success_at,
        max(fetched_at) FILTER (WHERE status = 200) AS last_success_at
    FROM requests GROUP BY location
)
SELECT l.location, l.active, coalesce(p.requests, 0) AS requests, coalesce(p.successes, 0) AS successes,
    p.first_success_at, p.last_success_at
FROM locations l LEFT JOIN per p ON l.location = p.location
