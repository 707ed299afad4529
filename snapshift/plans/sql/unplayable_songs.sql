WITH @days,
playable AS (SELECT sid, max(snapshot_date) AS d FROM song_snaps WHERE available GROUP BY sid)
SELECT DISTINCT m.pid, m.sid, p.name AS playlist_name, p.subscribed, s.name, a.d AS last_available,
       (SELECT min(o.snapshot_date) FROM song_snaps AS o
        WHERE o.sid = m.sid AND o.snapshot_date > coalesce(a.d, DATE '0001-01-01')) AS unavailable_since
FROM member_snaps AS m
JOIN playlist_snaps AS p ON p.pid = m.pid AND p.snapshot_date = m.snapshot_date
JOIN song_snaps AS s ON s.sid = m.sid AND s.snapshot_date = m.snapshot_date
LEFT JOIN playable AS a ON a.sid = m.sid
WHERE m.snapshot_date = (SELECT d FROM c) AND s.available IS DISTINCT FROM true
