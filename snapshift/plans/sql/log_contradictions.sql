WITH rows AS (
    SELECT 'past_playlist_changes' AS table_name, change_date, pid, CAST(NULL AS BIGINT) AS sid, change_type, old_name, new_name,
           CAST(NULL AS BOOLEAN) AS old_available, CAST(NULL AS BOOLEAN) AS new_available FROM past_playlist_changes
    UNION ALL SELECT 'past_song_changes', change_date, NULL, sid, change_type, old_name, new_name, old_available, new_available FROM past_song_changes
    UNION ALL SELECT 'past_member_changes', change_date, pid, sid, change_type, NULL, NULL, NULL, NULL FROM past_member_changes
),
-- Each row with the latest earlier one of the same entity.
pairs AS (
    SELECT r.*, b.change_date AS previous_date, b.change_type AS previous_type, b.new_name AS had_name, b.new_available AS had_available
    FROM rows AS r JOIN rows AS b ON r.table_name = b.table_name AND r.pid IS NOT DISTINCT FROM b.pid
        AND r.sid IS NOT DISTINCT FROM b.sid AND b.change_date < r.change_date
    QUALIFY row_number() OVER (PARTITION BY r.table_name, r.pid, r.sid, r.change_date ORDER BY b.change_date DESC) = 1
),
judged AS (
    SELECT *, CASE
        WHEN change_type = 'ADD' AND previous_type <> 'DEL' THEN 'presence'
        WHEN change_type <> 'ADD' AND previous_type = 'DEL' THEN 'presence'
        WHEN change_type <> 'ADD' AND (old_name IS DISTINCT FROM had_name OR old_available IS DISTINCT FROM had_available) THEN 'values'
    END AS fault FROM pairs
)
SELECT table_name, change_date, pid, sid, change_type, previous_date, previous_type, fault FROM judged WHERE fault IS NOT NULL
