requests AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY request_id) AS rn
        FROM weather_responses
    ) WHERE rn = 1
),
bodies AS (
    SELECT *,
        coalesce(json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS parsed
    FROM requests
),
fields AS (
    SELECT request_id, batch_id, location, status, fetched_at, parsed,
        json_extract_string(j, '$.id') AS raw_id,
        TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) AS city_id,
        json_extract_string(j, '$.dt') AS raw_dt,
        TRY_CAST(json_extract_string(j, '$.dt') AS BIGINT) AS dt,
        coalesce(json_type(j, '$.name') = 'VARCHAR', false) AS name_is_text,
        json_extract_string(j, '$.name') AS city_name,
        json_extract_string(j, '$.main.temp') AS raw_temperature,
        json_extract_string(j, '$.main.pressure') AS raw_pressure,
        json_extract_string(j, '$.main.humidity') AS raw_humidity,
        json_extract_string(j, '$.wind.speed') AS raw_wind_speed,
        json_extract_string(j, '$.wind.deg') AS raw_wind_deg,
        json_extract_string(j, '$.rain."1h"') AS raw_rain_1h,
        coalesce(json_exists(j, '$.main.temp'), false) AS has_temperature,
        coalesce(json_exists(j, '$.main.pressure'), false) AS has_pressure,
        coalesce(json_exists(j, '$.main.humidity'), false) AS has_humidity,
        coalesce(json_exists(j, '$.wind.speed'), false) AS has_wind_speed,
        coalesce(json_exists(j, '$.wind.deg'), false) AS has_wind_deg,
        j
    FROM (SELECT *, CASE WHEN parsed THEN body::JSON END AS j FROM bodies)
),
typed AS (
    SELECT *,
        TRY_CAST(raw_temperature AS DECIMAL(5,2)) AS temperature,
        TRY_CAST(raw_pressure AS DECIMAL(7,2)) AS pressure,
        TRY_CAST(trunc(TRY_CAST(raw_humidity AS DOUBLE)) AS SMALLINT) AS humidity,
        TRY_CAST(raw_wind_speed AS DECIMAL(5,2)) AS wind_speed,
        TRY_CAST(raw_wind_deg AS DECIMAL(5,2)) AS wind_deg,
        TRY_CAST(raw_rain_1h AS DECIMAL(6,2)) AS rain_1h,
        make_timestamp((dt - 10800) * 1000000) AS observed_at
    FROM fields
),
classified AS (
    SELECT *,
        CASE
            WHEN status IS NULL OR status <> 200 THEN 'http'
            WHEN NOT parsed THEN 'malformed'
            WHEN raw_id IS NULL OR raw_dt IS NULL OR NOT name_is_text
                 OR NOT has_temperature OR NOT has_pressure OR NOT has_humidity
                 OR NOT has_wind_speed OR NOT has_wind_deg THEN 'missing'
            WHEN length(city_name) > 60 OR city_id IS NULL OR dt IS NULL
                 OR (raw_temperature IS NOT NULL AND temperature IS NULL)
                 OR (raw_pressure IS NOT NULL AND pressure IS NULL)
                 OR (raw_humidity IS NOT NULL AND humidity IS NULL)
                 OR (raw_wind_speed IS NOT NULL AND wind_speed IS NULL)
                 OR (raw_wind_deg IS NOT NULL AND wind_deg IS NULL)
                 OR (raw_rain_1h IS NOT NULL AND rain_1h IS NULL) THEN 'coercion'
        END AS reason
    FROM typed
),
staged AS (
    SELECT request_id, batch_id, city_id, city_name, temperature, pressure, humidity,
        wind_speed, wind_deg, rain_1h, observed_at,
        CAST(observed_at AS DATE) AS obs_date, strftime(observed_at, '%H:%M:%S') AS obs_time,
        dt, fetched_at, j
    FROM classified WHERE reason IS NULL
)
