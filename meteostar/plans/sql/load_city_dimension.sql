WITH {{staged}}
SELECT city_id, city_name FROM loaded_cities
UNION ALL
SELECT city_id, min(city_name) FROM staged
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM loaded_cities WHERE city_id IS NOT NULL)
GROUP BY city_id
