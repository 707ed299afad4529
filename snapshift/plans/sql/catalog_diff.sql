WITH playlists AS (
    SELECT NULL::DATE AS d, pid AS id, name, subscribed, track_count, cover_url FROM known_playlists
    UNION ALL SELECT snapshot_date, pid, name, subscribed, track_count, cover_url FROM playlist_snaps
),
songs AS (
    SELECT NULL::DATE AS d, sid AS id, name, available FROM known_songs
    UNION ALL SELECT snapshot_date, sid, name, available FROM song_snaps
),
numbered_playlists AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d NULLS FIRST) AS n FROM playlists),
numbered_songs AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d NULLS FIRST) AS n FROM songs)
SELECT b.d AS change_date, 'known_playlists' AS table_name, b.id, CASE WHEN a.id IS NULL THEN 'ADD' ELSE 'CHG' END AS change_type,
    a.name AS old_name, b.name AS new_name, a.subscribed AS old_subscribed, b.subscribed AS new_subscribed,
    a.track_count AS old_track_count, b.track_count AS new_track_count, a.cover_url AS old_cover_url, b.cover_url AS new_cover_url,
    NULL::BOOLEAN AS old_available, NULL::BOOLEAN AS new_available
FROM numbered_playlists b LEFT JOIN numbered_playlists a ON a.id = b.id AND a.n = b.n - 1
WHERE b.d IS NOT NULL AND (a.id IS NULL OR a.name IS DISTINCT FROM b.name OR a.subscribed IS DISTINCT FROM b.subscribed
    OR a.track_count IS DISTINCT FROM b.track_count OR a.cover_url IS DISTINCT FROM b.cover_url)
UNION ALL
SELECT b.d, 'known_songs', b.id, CASE WHEN a.id IS NULL THEN 'ADD' ELSE 'CHG' END,
    a.name, b.name, NULL, NULL, NULL, NULL, NULL, NULL, a.available, b.available
FROM numbered_songs b LEFT JOIN numbered_songs a ON a.id = b.id AND a.n = b.n - 1
WHERE b.d IS NOT NULL AND (a.id IS NULL OR a.name IS DISTINCT FROM b.name OR a.available IS DISTINCT FROM b.available)
