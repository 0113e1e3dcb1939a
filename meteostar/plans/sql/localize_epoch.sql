WITH {{staged}}
SELECT request_id, dt, observed_at, CAST(observed_at AS DATE) AS obs_date, strftime(observed_at, '%H:%M:%S') AS obs_time
FROM classified WHERE status = 200 AND parsed AND dt IS NOT NULL
