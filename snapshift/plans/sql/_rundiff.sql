-- The playlist log of the captured day against its baseline; empty when the capture fails.
addc AS (SELECT pid, count(*) AS n FROM (SELECT sid, pid FROM cm EXCEPT SELECT sid, pid FROM pm) GROUP BY pid),
delc AS (SELECT pid, count(*) AS n FROM (SELECT sid, pid FROM pm EXCEPT SELECT sid, pid FROM cm) GROUP BY pid),
changed AS (
    SELECT cs.sid FROM cs JOIN ps ON cs.sid = ps.sid
    WHERE cs.name IS DISTINCT FROM ps.name OR cs.available IS DISTINCT FROM ps.available
),
touched AS (SELECT DISTINCT pid FROM cm WHERE sid IN (SELECT sid FROM changed)),
logged AS (
    SELECT 'ADD' AS change_type, cp.pid, cp.name AS old_name, cp.name AS new_name,
           coalesce(addc.n, 0) AS songs_added, 0 AS songs_deleted
    FROM cp LEFT JOIN addc ON cp.pid = addc.pid WHERE cp.pid NOT IN (SELECT pid FROM pp)
    UNION ALL
    SELECT 'DEL', pp.pid, pp.name, pp.name, 0, coalesce(delc.n, 0)
    FROM pp LEFT JOIN delc ON pp.pid = delc.pid WHERE pp.pid NOT IN (SELECT pid FROM cp)
    UNION ALL
    SELECT 'CHG', cp.pid, pp.name, cp.name, coalesce(addc.n, 0), coalesce(delc.n, 0)
    FROM cp JOIN pp ON cp.pid = pp.pid
    LEFT JOIN addc ON cp.pid = addc.pid LEFT JOIN delc ON cp.pid = delc.pid
    WHERE cp.name IS DISTINCT FROM pp.name OR coalesce(addc.n, 0) > 0 OR coalesce(delc.n, 0) > 0
       OR cp.pid IN (SELECT pid FROM touched)
)
SELECT (SELECT d FROM c) AS change_date, change_type, pid, old_name, new_name,
       CAST(songs_added AS BIGINT) AS songs_added, CAST(songs_deleted AS BIGINT) AS songs_deleted
FROM logged
WHERE NOT (SELECT f FROM failed)
