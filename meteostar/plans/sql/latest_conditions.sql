WITH {{staged}},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY observed_at DESC, fetched_at DESC, request_id DESC) AS rn
    FROM staged
)
SELECT city_id, request_id, observed_at, temperature, humidity, wind_speed, rain_1h FROM ranked WHERE rn = 1
