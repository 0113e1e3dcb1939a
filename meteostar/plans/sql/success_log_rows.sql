WITH requests AS (SELECT DISTINCT * FROM weather_responses)
SELECT batch_id, CAST(request_id AS VARCHAR) AS entry_key,
    CASE WHEN url IS NULL OR url = '' THEN NULL
         ELSE regexp_replace(url, '([?&]appid=)[^&#]*', '\1***', 'g') END AS url_masked,
    status AS code, nullif(body, '') AS response_json, 'INFO' AS level, 'API request succeeded' AS message
FROM requests WHERE status = 200
