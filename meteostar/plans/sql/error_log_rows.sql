WITH requests AS (SELECT DISTINCT request_id, batch_id, location, url, status, error FROM weather_responses)
SELECT batch_id, CAST(request_id AS VARCHAR) AS entry_key,
    CASE WHEN url IS NULL OR url = '' THEN NULL
         ELSE regexp_replace(url, '([?&]appid=)[^&#]*', '\1***', 'g') END AS url_masked,
    status AS code, CAST(NULL AS VARCHAR) AS response_json, 'ERROR' AS level,
    'API request for ' || location || ' failed: ' || coalesce(CAST(status AS VARCHAR), error, 'no response') AS message
FROM requests WHERE status IS NULL OR status <> 200
