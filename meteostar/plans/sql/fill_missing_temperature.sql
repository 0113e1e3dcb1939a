WITH f AS (
    SELECT *, epoch(obs_date + CAST(obs_time AS TIME))::BIGINT AS s FROM loaded_observations
),
v AS (
    SELECT city_id, s, sum(temperature)::DOUBLE / count(temperature) AS val
    FROM f WHERE temperature IS NOT NULL GROUP BY ALL
),
g AS (SELECT city_id, obs_date, obs_time, s FROM f WHERE temperature IS NULL),
p AS (
    SELECT g.*,
        (SELECT arg_max(struct_pack(s := v.s, val := v.val), v.s) FROM v WHERE v.city_id = g.city_id AND v.s < g.s) AS prev,
        (SELECT arg_min(struct_pack(s := v.s, val := v.val), v.s) FROM v WHERE v.city_id = g.city_id AND v.s > g.s) AS nxt
    FROM g
)
SELECT city_id, obs_date, obs_time,
    CASE WHEN prev IS NOT NULL AND nxt IS NOT NULL
         THEN prev.val + (nxt.val - prev.val) * (s - prev.s)::DOUBLE / (nxt.s - prev.s)::DOUBLE END AS filled
FROM p
