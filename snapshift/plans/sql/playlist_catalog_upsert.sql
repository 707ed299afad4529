WITH @days,
ranked AS (
    SELECT pid, name, subscribed, track_count, cover_url, 0 AS src FROM known_playlists
    UNION ALL SELECT pid, name, subscribed, track_count, cover_url, 1 FROM playlist_snaps
        WHERE snapshot_date = (SELECT d FROM p)
    UNION ALL SELECT pid, name, subscribed, track_count, cover_url, 2 FROM playlist_snaps
        WHERE snapshot_date = (SELECT d FROM c)
)
SELECT pid, name, subscribed, track_count, cover_url FROM ranked
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY src DESC) = 1
