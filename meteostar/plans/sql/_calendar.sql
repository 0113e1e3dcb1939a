calendar AS (
    SELECT obs_date, obs_time,
        CAST(year(obs_date) AS INTEGER) AS year,
        CAST(month(obs_date) AS INTEGER) AS month,
        CAST(day(obs_date) AS INTEGER) AS day,
        CAST(quarter(obs_date) AS INTEGER) AS quarter,
        CAST((dayofyear(obs_date) + dayofweek(date_trunc('year', obs_date)) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
        CAST(dayofweek(obs_date) + 1 AS INTEGER) AS day_of_week,
        strftime(obs_date, '%B') AS month_name,
        strftime(obs_date, '%A') AS day_name,
        strftime(obs_date, '%Y-%m') AS year_month,
        CASE WHEN CAST(substr(obs_time, 1, 2) AS INTEGER) BETWEEN 6 AND 11 THEN 'MANHÃ'
             WHEN CAST(substr(obs_time, 1, 2) AS INTEGER) BETWEEN 12 AND 17 THEN 'TARDE'
             ELSE 'NOITE' END AS shift
    FROM instants
)
