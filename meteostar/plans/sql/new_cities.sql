WITH {{staged}}
SELECT city_id, min(city_name) AS city_name, count(DISTINCT city_name) AS names_seen
FROM staged
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM loaded_cities WHERE city_id IS NOT NULL)
GROUP BY city_id
