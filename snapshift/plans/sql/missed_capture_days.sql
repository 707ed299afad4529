WITH span AS (SELECT min(grab_date) AS lo, max(grab_date) AS hi FROM grab_runs),
cal AS (SELECT CAST(unnest(generate_series((SELECT lo FROM span), (SELECT hi FROM span), INTERVAL 1 DAY)) AS DATE) AS day),
captured AS (
    SELECT snapshot_date AS day FROM playlist_snaps
    UNION SELECT snapshot_date FROM song_snaps
    UNION SELECT snapshot_date FROM member_snaps
)
SELECT cal.day, CAST((SELECT count(*) FROM grab_runs AS g WHERE g.grab_date = cal.day) AS BIGINT) AS runs
FROM cal WHERE cal.day NOT IN (SELECT day FROM captured)
