WITH @status,
started AS (SELECT min(fetched_at) AS ts FROM api_responses WHERE snapshot_date = (SELECT d FROM pend))
SELECT grab_date, grab_time FROM grab_runs
UNION
SELECT CAST(ts AS DATE), strftime(ts, '%H:%M:%S') FROM started
