SELECT f.city_id, count(*) AS orphan_rows
FROM loaded_observations f
WHERE f.city_id IS NOT NULL AND f.city_id NOT IN (SELECT city_id FROM loaded_cities WHERE city_id IS NOT NULL)
GROUP BY f.city_id
