WITH @days,
removed AS (SELECT sid, pid FROM pm EXCEPT SELECT sid, pid FROM cm)
SELECT (SELECT d FROM c) AS change_date, r.pid, pp.name, CAST(count(*) AS BIGINT) AS songs_deleted
FROM removed AS r JOIN pp ON r.pid = pp.pid
GROUP BY r.pid, pp.name
