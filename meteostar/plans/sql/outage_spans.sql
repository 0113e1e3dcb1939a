WITH requests AS (
    SELECT DISTINCT request_id, location, status, fetched_at, (status IS NULL OR status <> 200) AS failed
    FROM weather_responses
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY fetched_at, request_id) AS pos FROM requests
),
runs AS (
    SELECT *, pos - row_number() OVER (PARTITION BY location, failed ORDER BY pos) AS grp FROM ordered
),
spans AS (
    SELECT location, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS failures,
        arg_min(request_id, pos) AS first_request_id, min(fetched_at) AS start_at, arg_max(fetched_at, pos) AS end_at
    FROM runs WHERE failed GROUP BY location, grp
)
SELECT s.location, s.first_request_id, s.failures, s.start_at, s.end_at, o.fetched_at AS recovered_at
FROM spans s LEFT JOIN ordered o ON o.location = s.location AND o.pos = s.last_pos + 1
