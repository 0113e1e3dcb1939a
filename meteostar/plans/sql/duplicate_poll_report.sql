WITH {{staged}}
SELECT city_id, observed_at, count(*) AS requests,
    count(DISTINCT (temperature, pressure, humidity, wind_speed, wind_deg, rain_1h)) AS versions
FROM staged GROUP BY ALL HAVING count(*) > 1
