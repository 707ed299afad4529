WITH @days,
f AS (SELECT min(d) AS d FROM days),
logs AS (
    SELECT 'playlist_snaps' AS table_name, change_date, pid, CAST(NULL AS BIGINT) AS sid, change_type <> 'ADD' AS present, old_name AS name,
           CAST(NULL AS BOOLEAN) AS available FROM past_playlist_changes
    UNION ALL SELECT 'song_snaps', change_date, NULL, sid, change_type <> 'ADD', old_name, old_available FROM past_song_changes
    UNION ALL SELECT 'member_snaps', change_date, pid, sid, change_type <> 'ADD', NULL, NULL FROM past_member_changes
),
bounds AS (SELECT min(change_date) - 1 AS lo, max(change_date) AS hi FROM logs),
calendar AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM bounds),
-- The first stored snapshot follows the last log row.
states AS (
    SELECT * FROM logs
    UNION ALL SELECT DISTINCT 'playlist_snaps', (SELECT hi + 1 FROM bounds), pid, NULL, true, name, NULL FROM playlist_snaps WHERE snapshot_date = (SELECT d FROM f)
    UNION ALL SELECT DISTINCT 'song_snaps', (SELECT hi + 1 FROM bounds), NULL, sid, true, name, available FROM song_snaps WHERE snapshot_date = (SELECT d FROM f)
    UNION ALL SELECT DISTINCT 'member_snaps', (SELECT hi + 1 FROM bounds), pid, sid, true, NULL, NULL FROM member_snaps WHERE snapshot_date = (SELECT d FROM f)
),
-- Every day of every entity, each decided by the entity's next row.
daily AS (
    SELECT calendar.d, table_name, pid, sid, arg_min({'present': present, 'name': name, 'available': available}, change_date) AS s
    FROM calendar JOIN states ON change_date > calendar.d GROUP BY ALL
),
held AS (SELECT d, table_name, pid, sid, s.name AS name, s.available AS available FROM daily WHERE s.present),
runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY table_name, pid, sid, name, available ORDER BY d) AS INTEGER) AS run FROM held)
SELECT table_name, pid, sid, min(d) AS first_day, max(d) AS last_day, name, available
FROM runs GROUP BY table_name, pid, sid, name, available, run
