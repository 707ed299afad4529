WITH @days
SELECT (SELECT d FROM c) AS change_date, 'ADD' AS change_type, sid,
       CAST(NULL AS BOOLEAN) AS old_available, available AS new_available, name AS old_name, name AS new_name
FROM cs WHERE sid NOT IN (SELECT sid FROM ps)
UNION ALL
SELECT (SELECT d FROM c), 'DEL', sid, available, NULL, name, name
FROM ps WHERE sid NOT IN (SELECT sid FROM cs)
UNION ALL
SELECT (SELECT d FROM c), 'CHG', cs.sid, ps.available, cs.available, ps.name, cs.name
FROM cs JOIN ps ON cs.sid = ps.sid
WHERE cs.name IS DISTINCT FROM ps.name OR cs.available IS DISTINCT FROM ps.available
