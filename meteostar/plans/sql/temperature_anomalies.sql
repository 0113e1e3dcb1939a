WITH r AS (SELECT *, month(obs_date) AS m FROM loaded_observations WHERE temperature IS NOT NULL),
s AS (
    SELECT city_id, m, sum(temperature)::DOUBLE / count(temperature) AS mu, stddev_pop(temperature::DOUBLE) AS sd
    FROM r GROUP BY ALL HAVING stddev_pop(temperature::DOUBLE) > 0
)
SELECT r.city_id, r.obs_date, r.obs_time, r.temperature, (r.temperature::DOUBLE - s.mu) / s.sd AS z
FROM r JOIN s ON r.city_id = s.city_id AND r.m = s.m
WHERE abs((r.temperature::DOUBLE - s.mu) / s.sd) > 3
