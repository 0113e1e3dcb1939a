WITH {{staged}},
items AS (
    SELECT city_id, unnest(from_json(json_extract(j, '$.weather'), '[{"main":"VARCHAR","description":"VARCHAR"}]')) AS w
    FROM staged
)
SELECT w.main AS main, w.description AS description, count(*) AS entries, count(DISTINCT city_id) AS cities
FROM items GROUP BY ALL
