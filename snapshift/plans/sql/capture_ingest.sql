WITH @status, @capture
SELECT * FROM (
    SELECT 'playlist_snaps' AS table_name, (SELECT d FROM pend) AS snapshot_date, CAST(count(*) AS BIGINT) AS rows FROM ip
    UNION ALL SELECT 'song_snaps', (SELECT d FROM pend), count(*) FROM isg
    UNION ALL SELECT 'member_snaps', (SELECT d FROM pend), count(*) FROM im
) AS t WHERE NOT (SELECT f FROM failed)
