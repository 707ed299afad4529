WITH d AS (SELECT DISTINCT grab_date AS day FROM grab_runs)
SELECT day, (SELECT max(e.day) FROM d AS e WHERE e.day < d.day) AS baseline_day FROM d
