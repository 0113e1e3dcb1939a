SELECT CASE WHEN CAST(substr(obs_time, 1, 2) AS INTEGER) BETWEEN 6 AND 11 THEN 'MANHÃ'
            WHEN CAST(substr(obs_time, 1, 2) AS INTEGER) BETWEEN 12 AND 17 THEN 'TARDE'
            ELSE 'NOITE' END AS shift,
    count(*) AS n_rows, count(DISTINCT (obs_date, obs_time)) AS n_instants
FROM loaded_observations GROUP BY 1
