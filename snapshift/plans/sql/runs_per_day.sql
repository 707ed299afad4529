WITH @status
SELECT (SELECT d FROM pend) AS grab_date, CAST(count(*) AS BIGINT) AS runs,
       CASE WHEN count(*) = 0 THEN 'new_day' ELSE 'rerun' END AS action
FROM grab_runs WHERE grab_date = (SELECT d FROM pend)
