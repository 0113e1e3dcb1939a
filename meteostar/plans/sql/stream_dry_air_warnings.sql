WITH {{staged}},
instants AS (
    SELECT city_id, observed_at, min(humidity) AS humidity FROM staged WHERE humidity IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (humidity >= 30) OVER w AS spell, lead(observed_at) OVER w AS following
    FROM instants WINDOW w AS (PARTITION BY city_id ORDER BY observed_at)
)
SELECT city_id, min(observed_at) AS opened_at, arg_max(row(following), observed_at)[1] AS closed_at,
    count(*) AS instants, min(humidity) AS lowest_humidity
FROM numbered WHERE humidity < 30 GROUP BY city_id, spell
