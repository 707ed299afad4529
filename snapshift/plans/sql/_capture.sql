-- The pending day's ingested snapshot as the current side, the latest stored day
-- before it as the baseline, and whether the capture fails its checks.
ip AS (
    SELECT snapshot_date, e.id AS pid, e.name AS name, e.subscribed AS subscribed, e.trackCount AS track_count
    FROM (SELECT snapshot_date, unnest(b.playlist) AS e FROM lists)
),
im AS (SELECT snapshot_date, unnest(list_concat(head, tail)) AS sid, pid FROM tails),
cands AS (
    SELECT snapshot_date, sid, name, available, seq, pos FROM inline
    UNION ALL SELECT snapshot_date, sid, name, available, seq, pos FROM detail
),
isg AS (
    SELECT snapshot_date, sid, name, available FROM cands
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, sid ORDER BY seq DESC, pos DESC) = 1
),
failed AS (
    SELECT EXISTS (SELECT 1 FROM outcomes AS o JOIN att AS a ON a.request_id = o.request_id
                   WHERE a.snapshot_date = (SELECT d FROM pend)
                     AND (o.accepted_seq IS NULL))
        OR EXISTS (SELECT pid FROM ip GROUP BY pid HAVING count(*) > 1)
        OR EXISTS (SELECT sid, pid FROM im GROUP BY sid, pid HAVING count(*) > 1)
        OR EXISTS (SELECT 1 FROM ip WHERE name IS NULL OR subscribed IS NULL OR track_count IS NULL)
        OR EXISTS (SELECT 1 FROM isg WHERE name IS NULL OR available IS NULL) AS f
),
c AS (SELECT d FROM pend),
p AS (SELECT max(d) AS d FROM cdays WHERE d < (SELECT d FROM pend)),
pp AS (SELECT DISTINCT pid, name FROM playlist_snaps WHERE snapshot_date = (SELECT d FROM p)),
cp AS (SELECT DISTINCT pid, name FROM ip),
ps AS (SELECT DISTINCT sid, name, available FROM song_snaps WHERE snapshot_date = (SELECT d FROM p)),
cs AS (SELECT DISTINCT sid, name, available FROM isg),
pm AS (SELECT DISTINCT sid, pid FROM member_snaps WHERE snapshot_date = (SELECT d FROM p)),
cm AS (SELECT DISTINCT sid, pid FROM im)
