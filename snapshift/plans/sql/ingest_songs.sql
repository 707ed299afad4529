WITH @status,
cands AS (
    SELECT snapshot_date, sid, name, available, seq, pos FROM inline
    UNION ALL
    SELECT snapshot_date, sid, name, available, seq, pos FROM detail
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, sid ORDER BY seq DESC, pos DESC) AS rn FROM cands
)
SELECT snapshot_date, sid, name, available FROM best WHERE rn = 1
