WITH {{staged}},
names AS (
    SELECT DISTINCT city_id, city_name FROM (
        SELECT city_id, city_name FROM staged
        UNION ALL SELECT city_id, city_name FROM loaded_cities
    ) WHERE city_id IS NOT NULL AND city_name IS NOT NULL
),
grouped AS (
    SELECT city_id, list_sort(list(city_name)) AS names, CAST(count(*) AS INTEGER) AS n_names
    FROM names GROUP BY city_id HAVING count(*) > 1
)
SELECT g.city_id, c.city_name AS loaded_name, g.names, g.n_names
FROM grouped g LEFT JOIN loaded_cities c ON g.city_id = c.city_id
