WITH r AS (
    SELECT city_id, strftime(obs_date, '%Y-%m') AS year_month,
        CASE WHEN wind_speed = 0 THEN 'CALM'
             ELSE (['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'])
                  [CAST(floor(((wind_deg::DOUBLE + 11.25) % 360 + 360) % 360 / 22.5) AS INTEGER) + 1] END AS sector
    FROM loaded_observations WHERE wind_deg IS NOT NULL AND wind_speed IS NOT NULL
),
c AS (SELECT city_id, year_month, sector, count(*) AS n_obs FROM r GROUP BY ALL)
SELECT city_id, year_month, sector, n_obs, n_obs / sum(n_obs) OVER (PARTITION BY city_id, year_month) AS share FROM c
