WITH daily AS (
    SELECT schema_name, table_name, CAST(make_timestamp(epoch_us(modified_at)) AS DATE) AS day, sum(n_bytes) AS bytes_added
    FROM table_files WHERE n_rows IS NOT NULL GROUP BY ALL
)
SELECT schema_name, table_name, day, CAST(bytes_added AS BIGINT) AS bytes_added,
    CAST(sum(bytes_added) OVER (PARTITION BY schema_name, table_name ORDER BY day) AS BIGINT) AS cumulative_bytes
FROM daily
