SELECT schema_name, table_name, count(*) AS files, CAST(sum(n_rows) AS BIGINT) AS n_rows,
    CAST(CAST((sum(n_bytes)::HUGEINT * 20000 + 1048576) // 2097152 AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) AS size_mb
FROM table_files WHERE n_rows IS NOT NULL
GROUP BY schema_name, table_name
