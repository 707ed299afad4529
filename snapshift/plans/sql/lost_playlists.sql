WITH @days,
lost AS (
    SELECT DISTINCT pid, name, subscribed, snapshot_date FROM playlist_snaps AS p
    WHERE snapshot_date = (SELECT max(q.snapshot_date) FROM playlist_snaps AS q WHERE q.pid = p.pid) AND snapshot_date < (SELECT d FROM c)
),
last_songs AS (
    SELECT DISTINCT sid, name, available FROM song_snaps AS s
    WHERE snapshot_date = (SELECT max(t.snapshot_date) FROM song_snaps AS t WHERE t.sid = s.sid)
),
names AS (SELECT * FROM last_songs UNION ALL SELECT sid, name, available FROM known_songs WHERE sid NOT IN (SELECT sid FROM last_songs WHERE sid IS NOT NULL)),
held AS (SELECT DISTINCT snapshot_date, pid, sid FROM member_snaps)
SELECT lost.pid, held.sid, lost.name AS playlist_name, lost.subscribed, lost.snapshot_date AS last_seen, names.name, names.available,
       CASE WHEN held.sid IS NOT NULL THEN held.sid IN (SELECT sid FROM cm WHERE sid IS NOT NULL) END AS held_elsewhere
FROM lost LEFT JOIN held ON held.pid = lost.pid AND held.snapshot_date = lost.snapshot_date LEFT JOIN names ON names.sid = held.sid
