WITH @days,
ranked AS (
    SELECT sid, name, available, 0 AS src FROM known_songs
    UNION ALL SELECT sid, name, available, 1 FROM song_snaps WHERE snapshot_date = (SELECT d FROM p)
    UNION ALL SELECT sid, name, available, 2 FROM song_snaps WHERE snapshot_date = (SELECT d FROM c)
)
SELECT sid, name, available FROM ranked
QUALIFY row_number() OVER (PARTITION BY sid ORDER BY src DESC) = 1
