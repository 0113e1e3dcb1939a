WITH {{staged}}
SELECT request_id, reason IS NULL AS fits,
    CASE WHEN reason IS NULL THEN city_id END AS city_id,
    CASE WHEN reason IS NULL THEN city_name END AS city_name,
    CASE WHEN reason IS NULL THEN temperature END AS temperature,
    CASE WHEN reason IS NULL THEN pressure END AS pressure,
    CASE WHEN reason IS NULL THEN humidity END AS humidity,
    CASE WHEN reason IS NULL THEN wind_speed END AS wind_speed,
    CASE WHEN reason IS NULL THEN wind_deg END AS wind_deg,
    CASE WHEN reason IS NULL THEN rain_1h END AS rain_1h,
    CASE WHEN reason IS NULL THEN observed_at END AS observed_at
FROM classified WHERE status = 200
