WITH {{staged}},
latest AS (
    SELECT * FROM staged
    WHERE temperature IS NOT NULL AND pressure IS NOT NULL AND humidity IS NOT NULL AND wind_speed IS NOT NULL AND wind_deg IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id, obs_date, obs_time ORDER BY fetched_at DESC, request_id DESC) = 1
),
loaded AS (
    SELECT f.*, l.request_id AS taken, {'a': l.temperature, 'b': l.pressure, 'c': l.humidity, 'd': l.wind_speed, 'e': l.wind_deg, 'f': l.rain_1h} AS m,
        count(*) FILTER (WHERE f.temperature IS NOT DISTINCT FROM l.temperature AND f.pressure IS NOT DISTINCT FROM l.pressure
            AND f.humidity IS NOT DISTINCT FROM l.humidity AND f.wind_speed IS NOT DISTINCT FROM l.wind_speed
            AND f.wind_deg IS NOT DISTINCT FROM l.wind_deg AND f.rain_1h IS NOT DISTINCT FROM l.rain_1h)
            OVER (PARTITION BY f.city_id, f.obs_date, f.obs_time) AS same
    FROM loaded_observations f LEFT JOIN latest l USING (city_id, obs_date, obs_time)
)
SELECT city_id, obs_date, obs_time,
    CASE WHEN taken IS NULL THEN temperature ELSE m.a END AS temperature, CASE WHEN taken IS NULL THEN pressure ELSE m.b END AS pressure,
    CASE WHEN taken IS NULL THEN humidity ELSE m.c END AS humidity, CASE WHEN taken IS NULL THEN wind_speed ELSE m.d END AS wind_speed,
    CASE WHEN taken IS NULL THEN wind_deg ELSE m.e END AS wind_deg, CASE WHEN taken IS NULL THEN rain_1h ELSE m.f END AS rain_1h,
    taken IS NOT NULL AND same = 0 AS corrected
FROM loaded
QUALIFY row_number() OVER (PARTITION BY city_id, obs_date, obs_time
    ORDER BY loaded.temperature NULLS LAST, loaded.pressure NULLS LAST, loaded.humidity NULLS LAST,
        loaded.wind_speed NULLS LAST, loaded.wind_deg NULLS LAST, loaded.rain_1h NULLS LAST) = 1
