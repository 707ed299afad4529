WITH latest AS (SELECT max(snapshot_date) AS d FROM member_snaps),
held AS (
    SELECT DISTINCT m.sid, m.pid FROM member_snaps AS m JOIN playlist_snaps AS p ON p.pid = m.pid AND p.snapshot_date = m.snapshot_date
    WHERE m.snapshot_date = (SELECT d FROM latest)
)
SELECT 'playlists' AS section, change_date, change_type, l.pid, NULL AS sid, old_name, new_name, songs_added, songs_deleted,
       k.subscribed, NULL AS name, NULL AS available, NULL AS old_available, NULL AS new_available
FROM past_playlist_changes AS l JOIN known_playlists AS k ON l.pid = k.pid
UNION ALL
SELECT 'memberships', change_date, change_type, pid, m.sid, NULL, NULL, NULL, NULL, NULL, k.name, k.available, NULL, NULL
FROM past_member_changes AS m JOIN known_songs AS k ON m.sid = k.sid
UNION ALL
SELECT 'songs', change_date, change_type, h.pid, s.sid, old_name, new_name, NULL, NULL, NULL, NULL, NULL, old_available, new_available
FROM past_song_changes AS s JOIN held AS h ON s.sid = h.sid WHERE change_type = 'CHG'
