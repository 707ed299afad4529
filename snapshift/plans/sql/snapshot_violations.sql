WITH edges AS (SELECT DISTINCT snapshot_date, sid, pid FROM member_snaps)
SELECT snapshot_date, 'playlist_snaps' AS table_name, 'duplicate_key' AS violation, CAST(NULL AS BIGINT) AS sid, pid,
       CAST(count(*) AS BIGINT) AS n
FROM playlist_snaps GROUP BY snapshot_date, pid HAVING count(*) > 1
UNION ALL
SELECT snapshot_date, 'song_snaps', 'duplicate_key', sid, NULL, count(*)
FROM song_snaps GROUP BY snapshot_date, sid HAVING count(*) > 1
UNION ALL
SELECT snapshot_date, 'member_snaps', 'duplicate_key', sid, pid, count(*)
FROM member_snaps GROUP BY snapshot_date, sid, pid HAVING count(*) > 1
UNION ALL
SELECT snapshot_date, 'playlist_snaps', 'null_required', NULL, pid, 1
FROM playlist_snaps WHERE name IS NULL OR subscribed IS NULL OR track_count IS NULL
UNION ALL
SELECT snapshot_date, 'song_snaps', 'null_required', sid, NULL, 1
FROM song_snaps WHERE name IS NULL OR available IS NULL
UNION ALL
SELECT e.snapshot_date, 'member_snaps', 'orphan_song', e.sid, e.pid, 1
FROM edges AS e
WHERE NOT EXISTS (SELECT 1 FROM song_snaps AS s WHERE s.snapshot_date = e.snapshot_date AND s.sid = e.sid)
UNION ALL
SELECT e.snapshot_date, 'member_snaps', 'orphan_playlist', e.sid, e.pid, 1
FROM edges AS e
WHERE NOT EXISTS (SELECT 1 FROM playlist_snaps AS p WHERE p.snapshot_date = e.snapshot_date AND p.pid = e.pid)
