WITH instants AS (SELECT DISTINCT obs_date, obs_time FROM loaded_observations),
{{calendar}}
SELECT * FROM calendar
