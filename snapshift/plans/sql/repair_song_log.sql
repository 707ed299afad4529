SELECT change_date, change_type, sid, old_available, new_available,
       CASE WHEN change_type IN ('ADD', 'DEL') THEN new_name ELSE old_name END AS old_name,
       new_name
FROM past_song_changes
