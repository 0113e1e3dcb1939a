WITH {{staged}},
instants AS (
    SELECT DISTINCT obs_date, obs_time FROM (
        SELECT obs_date, obs_time FROM loaded_observations
        UNION ALL SELECT obs_date, obs_time FROM staged
    )
),
{{calendar}}
SELECT * FROM calendar
