WITH @days,
changed AS (
    SELECT cs.sid FROM cs JOIN ps ON cs.sid = ps.sid
    WHERE cs.name IS DISTINCT FROM ps.name OR cs.available IS DISTINCT FROM ps.available
)
SELECT (SELECT d FROM c) AS change_date, 'CHG' AS change_type, pid, name AS old_name, name AS new_name,
       CAST(0 AS BIGINT) AS songs_added, CAST(0 AS BIGINT) AS songs_deleted
FROM cp
WHERE pid IN (SELECT pid FROM cm WHERE sid IN (SELECT sid FROM changed))
