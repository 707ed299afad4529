WITH ranked AS (
    SELECT sid, name, available, DATE '0001-01-01' AS seen_on, 0 AS src FROM known_songs
    UNION ALL SELECT sid, name, available, snapshot_date, 1 FROM song_snaps
)
SELECT sid, name, available FROM ranked
QUALIFY row_number() OVER (PARTITION BY sid ORDER BY src DESC, seen_on DESC) = 1
