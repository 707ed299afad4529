WITH days AS (
    SELECT snapshot_date AS d FROM playlist_snaps
    UNION SELECT snapshot_date FROM song_snaps
    UNION SELECT snapshot_date FROM member_snaps
),
ranked_days AS (SELECT d, row_number() OVER (ORDER BY d DESC) AS r FROM days),
as_of AS (SELECT coalesce((SELECT d FROM ranked_days WHERE r = 2), (SELECT d FROM ranked_days WHERE r = 1)) AS d),
ranked AS (
    SELECT sid, name, available, DATE '0001-01-01' AS seen_on, 0 AS src FROM known_songs
    UNION ALL
    SELECT sid, name, available, snapshot_date, 1 FROM song_snaps
    WHERE snapshot_date <= (SELECT d FROM as_of)
)
SELECT sid, name, available FROM ranked
QUALIFY row_number() OVER (PARTITION BY sid ORDER BY src DESC, seen_on DESC) = 1
