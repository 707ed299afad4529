WITH @days,
numbered AS (SELECT d, row_number() OVER (ORDER BY d) AS i, lead(d) OVER (ORDER BY d) AS following FROM days WHERE d IS NOT NULL),
held AS (SELECT DISTINCT m.sid, m.pid, n.d, n.i, n.following FROM member_snaps AS m JOIN numbered AS n ON m.snapshot_date = n.d),
marked AS (
    SELECT *, CASE WHEN i - lag(i) OVER (PARTITION BY sid, pid ORDER BY i) = 1 THEN 0 ELSE 1 END AS starts FROM held
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY sid, pid ORDER BY i) AS run FROM marked)
SELECT sid, pid, min(d) AS joined, max(d) AS last_seen,
       (SELECT n.following FROM numbered AS n WHERE n.d = max(runs.d)) AS left_on, count(*) AS captured_days
FROM runs GROUP BY sid, pid, run
