WITH @days,
numbered AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM days WHERE d IS NOT NULL),
rows AS (
    SELECT DISTINCT 'playlist_snaps' AS table_name, pid, CAST(NULL AS BIGINT) AS sid, snapshot_date AS d, name, subscribed, track_count, cover_url,
           CAST(NULL AS BOOLEAN) AS available FROM playlist_snaps
    UNION ALL SELECT DISTINCT 'song_snaps', NULL, sid, snapshot_date, name, NULL, NULL, NULL, available FROM song_snaps
    UNION ALL SELECT DISTINCT 'member_snaps', pid, sid, snapshot_date, NULL, NULL, NULL, NULL, NULL FROM member_snaps
),
-- A row begins a run if the captured day before it lacks the entity or has other values.
marked AS (
    SELECT rows.*, CASE WHEN i - lag(i) OVER w = 1 AND lag(name) OVER w IS NOT DISTINCT FROM name
        AND lag(subscribed) OVER w IS NOT DISTINCT FROM subscribed AND lag(track_count) OVER w IS NOT DISTINCT FROM track_count
        AND lag(cover_url) OVER w IS NOT DISTINCT FROM cover_url AND lag(available) OVER w IS NOT DISTINCT FROM available THEN 0 ELSE 1 END AS begins
    FROM rows JOIN numbered USING (d) WINDOW w AS (PARTITION BY table_name, pid, sid ORDER BY i)
),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY table_name, pid, sid ORDER BY d) AS run FROM marked)
SELECT table_name, pid, sid, min(d) AS first_day, max(d) AS last_day, any_value(name) AS name, any_value(subscribed) AS subscribed,
       any_value(track_count) AS track_count, any_value(cover_url) AS cover_url, any_value(available) AS available
FROM runs GROUP BY table_name, pid, sid, run
