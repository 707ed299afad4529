WITH @backfill,
legacy AS (
    SELECT change_date, change_type, pid,
           CASE WHEN change_type = 'ADD' THEN new_name ELSE old_name END AS old_name,
           CASE WHEN change_type = 'DEL' THEN old_name ELSE new_name END AS new_name,
           songs_added, songs_deleted
    FROM past_playlist_changes
)
SELECT * FROM plog
UNION ALL
SELECT * FROM legacy AS l
WHERE NOT EXISTS (SELECT 1 FROM plog AS r WHERE r.change_date = l.change_date AND r.pid = l.pid)
