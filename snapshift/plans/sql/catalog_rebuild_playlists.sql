WITH ranked AS (
    SELECT pid, name, subscribed, track_count, cover_url, DATE '0001-01-01' AS seen_on, 0 AS src FROM known_playlists
    UNION ALL SELECT pid, name, subscribed, track_count, cover_url, snapshot_date, 1 FROM playlist_snaps
)
SELECT pid, name, subscribed, track_count, cover_url FROM ranked
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY src DESC, seen_on DESC) = 1
