WITH sizes AS (
    SELECT schema_name, table_name, sum(n_bytes)::HUGEINT AS b
    FROM table_files WHERE n_rows IS NOT NULL GROUP BY ALL
)
SELECT schema_name, table_name,
    CAST(CAST((b * 20000 + 1048576) // 2097152 AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) AS size_mb,
    CAST(CAST((b * 3 * 20000 + 1048576) // 2097152 AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) AS daily_mb,
    CAST(CAST((b * 90 * 20000 + 1048576) // 2097152 AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) AS monthly_mb,
    CAST(CAST((b * 1095 * 20000 + 1048576) // 2097152 AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) AS yearly_mb
FROM sizes
