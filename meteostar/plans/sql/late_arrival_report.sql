WITH {{staged}}
SELECT batch_id, count(*) AS staged_rows,
    count(*) FILTER (WHERE epoch_us(fetched_at) // 1000000 - dt > 3600) AS late_rows,
    max(epoch_us(fetched_at) // 1000000 - dt) AS max_lag_seconds
FROM staged GROUP BY batch_id
