WITH s AS (SELECT count(*)::DOUBLE / count(DISTINCT obs_date) AS r FROM loaded_observations)
SELECT r AS rows_per_day, r * 36 AS daily_bytes, r * 36 * 30 AS monthly_bytes, r * 36 * 365 AS yearly_bytes FROM s
