WITH rd AS (SELECT max(change_date) AS d FROM past_playlist_changes)
SELECT * FROM past_playlist_changes WHERE change_date <> (SELECT d FROM rd)
UNION ALL
SELECT change_date, change_type, pid,
       CASE WHEN change_type = 'ADD' THEN new_name ELSE old_name END,
       CASE WHEN change_type = 'DEL' THEN old_name ELSE new_name END,
       songs_added, songs_deleted
FROM past_playlist_changes WHERE change_date = (SELECT d FROM rd)
