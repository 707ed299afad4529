WITH days AS (
    SELECT snapshot_date AS d FROM playlist_snaps
    UNION SELECT snapshot_date FROM song_snaps
    UNION SELECT snapshot_date FROM member_snaps
),
ranked_days AS (SELECT d, row_number() OVER (ORDER BY d DESC) AS r FROM days),
as_of AS (SELECT coalesce((SELECT d FROM ranked_days WHERE r = 2), (SELECT d FROM ranked_days WHERE r = 1)) AS d),
ranked AS (
    SELECT pid, name, subscribed, track_count, cover_url, DATE '0001-01-01' AS seen_on, 0 AS src FROM known_playlists
    UNION ALL
    SELECT pid, name, subscribed, track_count, cover_url, snapshot_date, 1 FROM playlist_snaps
    WHERE snapshot_date <= (SELECT d FROM as_of)
)
SELECT pid, name, subscribed, track_count, cover_url FROM ranked
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY src DESC, seen_on DESC) = 1
