WITH @days
SELECT (SELECT d FROM c) AS change_date, 'ADD' AS change_type, sid, pid
FROM (SELECT sid, pid FROM cm EXCEPT SELECT sid, pid FROM pm) AS a
UNION ALL
SELECT (SELECT d FROM c), 'DEL', sid, pid
FROM (SELECT sid, pid FROM pm EXCEPT SELECT sid, pid FROM cm) AS r
