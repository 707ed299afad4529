WITH @days
SELECT (SELECT d FROM c) AS change_date, 'ADD' AS change_type, pid, name AS old_name, name AS new_name,
       CAST(0 AS BIGINT) AS songs_added, CAST(0 AS BIGINT) AS songs_deleted
FROM cp WHERE pid NOT IN (SELECT pid FROM pp)
UNION ALL
SELECT (SELECT d FROM c), 'DEL', pid, name, name, 0, 0
FROM pp WHERE pid NOT IN (SELECT pid FROM cp)
UNION ALL
SELECT (SELECT d FROM c), 'CHG', cp.pid, pp.name, cp.name, 0, 0
FROM cp JOIN pp ON cp.pid = pp.pid WHERE cp.name IS DISTINCT FROM pp.name
