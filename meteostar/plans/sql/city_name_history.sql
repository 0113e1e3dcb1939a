WITH {{staged}},
named AS (
    SELECT city_id, observed_at, city_name FROM staged
    QUALIFY row_number() OVER (PARTITION BY city_id, observed_at ORDER BY fetched_at DESC, request_id DESC) = 1
),
changes AS (
    SELECT *, count(*) OVER (PARTITION BY city_id ORDER BY observed_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS remaining
    FROM named
    QUALIFY city_name IS DISTINCT FROM lag(city_name) OVER (PARTITION BY city_id ORDER BY observed_at)
)
SELECT city_id, city_name, observed_at AS valid_from, lead(observed_at) OVER w AS valid_to,
    remaining - coalesce(lead(remaining) OVER w, 0) AS instants
FROM changes WINDOW w AS (PARTITION BY city_id ORDER BY observed_at)
