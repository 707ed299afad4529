-- The report day D (latest day of the playlist log), the latest membership day L,
-- and the three feed sections of D read against today's catalogs.
rd AS (SELECT max(change_date) AS d FROM past_playlist_changes),
ld AS (SELECT max(snapshot_date) AS d FROM member_snaps),
q1 AS (
    SELECT l.change_date, l.change_type, l.pid, l.old_name, l.new_name, l.songs_added, l.songs_deleted,
           k.subscribed
    FROM past_playlist_changes AS l JOIN known_playlists AS k ON l.pid = k.pid
    WHERE l.change_date = (SELECT d FROM rd)
),
q2 AS (
    SELECT m.change_date, m.change_type, m.sid, m.pid, k.name, k.available
    FROM past_member_changes AS m JOIN known_songs AS k ON m.sid = k.sid
    WHERE m.change_date = (SELECT d FROM rd)
),
held AS (
    SELECT DISTINCT sid, pid FROM member_snaps
    WHERE snapshot_date = (SELECT d FROM ld)
      AND pid IN (SELECT pid FROM playlist_snaps WHERE snapshot_date = (SELECT d FROM ld))
),
q3 AS (
    SELECT s.change_date, s.change_type, s.sid, h.pid, s.old_available, s.new_available, s.old_name, s.new_name
    FROM past_song_changes AS s JOIN held AS h ON s.sid = h.sid
    WHERE s.change_type = 'CHG' AND s.change_date = (SELECT d FROM rd)
),
items AS (
    SELECT change_date, pid, sid, change_type, old_name, new_name, old_available, new_available FROM q3
    UNION ALL
    SELECT change_date, pid, sid, change_type, name, name, available, available FROM q2
    WHERE NOT EXISTS (SELECT 1 FROM q3 WHERE q3.pid = q2.pid AND q3.sid = q2.sid)
)
