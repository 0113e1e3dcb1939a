WITH {{staged}}
SELECT request_id, batch_id, city_id, city_name, temperature, pressure, humidity,
    wind_speed, wind_deg, rain_1h, observed_at
FROM staged
