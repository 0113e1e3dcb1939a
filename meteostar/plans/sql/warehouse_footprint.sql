SELECT count(*) AS files, CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS n_rows,
    CAST(CAST((coalesce(sum(n_bytes), 0)::HUGEINT * 20000 + 1048576) // 2097152 AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) AS size_mb
FROM table_files WHERE n_rows IS NOT NULL
