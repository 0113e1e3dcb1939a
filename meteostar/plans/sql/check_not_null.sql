SELECT 'loaded_cities' AS table_name, 'city_id' AS column_name, count(*) FILTER (WHERE city_id IS NULL) AS null_count FROM loaded_cities
UNION ALL SELECT 'loaded_cities', 'city_name', count(*) FILTER (WHERE city_name IS NULL) FROM loaded_cities
UNION ALL SELECT 'loaded_observations', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM loaded_observations
UNION ALL SELECT 'loaded_observations', 'obs_date', count(*) FILTER (WHERE obs_date IS NULL) FROM loaded_observations
UNION ALL SELECT 'loaded_observations', 'obs_time', count(*) FILTER (WHERE obs_time IS NULL) FROM loaded_observations
