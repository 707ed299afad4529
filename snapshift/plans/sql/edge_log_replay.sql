WITH @backfill,
replay AS (
    SELECT pr.k AS day, m.sid, m.pid FROM pairs AS pr JOIN bm AS m ON m.snapshot_date = pr.b
    EXCEPT SELECT change_date, sid, pid FROM mdel
    UNION SELECT change_date, sid, pid FROM madd
),
actual AS (SELECT snapshot_date AS day, sid, pid FROM bm)
SELECT day, sid, pid, 'missing' AS side FROM (SELECT * FROM actual EXCEPT SELECT * FROM replay)
UNION ALL
SELECT day, sid, pid, 'extra' FROM (SELECT * FROM replay EXCEPT SELECT * FROM actual)
