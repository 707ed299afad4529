WITH @days,
added AS (SELECT sid, pid FROM cm EXCEPT SELECT sid, pid FROM pm)
SELECT (SELECT d FROM c) AS change_date, a.pid, cp.name, CAST(count(*) AS BIGINT) AS songs_added
FROM added AS a JOIN cp ON a.pid = cp.pid
GROUP BY a.pid, cp.name
