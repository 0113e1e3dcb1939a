WITH {{staged}}
SELECT city_id, strftime(observed_at, '%Y-%m') AS year_month, count(*) AS staged_rows,
    count(*) FILTER (WHERE epoch_us(fetched_at) // 1000000 - dt > 86400) AS stale_rows,
    max(epoch_us(fetched_at) // 1000000 - dt) AS max_lag_seconds
FROM staged GROUP BY ALL
