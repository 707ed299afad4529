WITH @backfill,
asked AS (
    SELECT m.*, coalesce(
        (SELECT max({'day': s.snapshot_date, 'name': s.name, 'available': s.available}) FROM song_snaps AS s
         WHERE s.sid = m.sid AND s.snapshot_date <= m.change_date),
        (SELECT max({'day': DATE '1970-01-01', 'name': k.name, 'available': k.available}) FROM known_songs AS k
         WHERE k.sid = m.sid)) AS song
    FROM mlog AS m
),
chg AS (
    SELECT s.change_date, m.pid, s.sid, s.old_name, s.new_name, s.old_available, s.new_available
    FROM slog AS s JOIN bm AS m ON m.snapshot_date = s.change_date AND m.sid = s.sid WHERE s.change_type = 'CHG'
),
items AS (
    SELECT change_date, pid, sid, 'CHG' AS item_type, old_name, new_name, old_available, new_available FROM chg
    UNION ALL
    SELECT change_date, pid, sid, change_type, song.name, song.name, song.available, song.available FROM asked AS a
    WHERE song IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM chg WHERE chg.change_date = a.change_date AND chg.pid = a.pid AND chg.sid = a.sid)
),
subs AS (SELECT DISTINCT snapshot_date, pid, subscribed FROM playlist_snaps),
rows AS (
    SELECT p.*, s.subscribed FROM plog AS p JOIN pairs AS pr ON pr.k = p.change_date
    JOIN subs AS s ON s.pid = p.pid AND s.snapshot_date = CASE WHEN p.change_type = 'DEL' THEN pr.b ELSE pr.k END
)
SELECT r.change_date, r.change_type, r.pid, r.old_name, r.new_name, r.songs_added, r.songs_deleted, r.subscribed,
       CAST(CASE r.change_type WHEN 'ADD' THEN 0 WHEN 'DEL' THEN 1 ELSE 2 END
            + CASE WHEN r.subscribed THEN 3 ELSE 0 END AS INTEGER) AS bucket,
       i.sid, i.item_type, i.old_name AS item_old_name, i.new_name AS item_new_name,
       i.old_available AS item_old_available, i.new_available AS item_new_available
FROM rows AS r LEFT JOIN items AS i ON i.change_date = r.change_date AND i.pid = r.pid
