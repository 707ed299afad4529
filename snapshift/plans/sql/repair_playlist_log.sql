SELECT change_date, change_type, pid,
       CASE WHEN change_type = 'ADD' THEN new_name ELSE old_name END AS old_name,
       CASE WHEN change_type = 'DEL' THEN old_name ELSE new_name END AS new_name,
       songs_added, songs_deleted
FROM past_playlist_changes
