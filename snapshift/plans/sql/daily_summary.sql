WITH span AS (SELECT min(change_date) AS lo, max(change_date) AS hi FROM past_playlist_changes),
days AS (SELECT CAST(unnest(generate_series((SELECT lo FROM span), (SELECT hi FROM span), INTERVAL 1 DAY)) AS DATE) AS day),
rows AS (
    SELECT l.* FROM past_playlist_changes AS l JOIN known_playlists AS k ON l.pid = k.pid
),
totals AS (
    SELECT change_date AS day,
           count(*) FILTER (WHERE change_type = 'ADD') AS a, count(*) FILTER (WHERE change_type = 'DEL') AS d,
           sum(songs_added) AS sa, sum(songs_deleted) AS sd
    FROM rows GROUP BY change_date
)
SELECT days.day,
       CAST(coalesce(a, 0) AS BIGINT) AS playlists_added, CAST(coalesce(d, 0) AS BIGINT) AS playlists_deleted,
       CAST(coalesce(sa, 0) AS BIGINT) AS songs_added, CAST(coalesce(sd, 0) AS BIGINT) AS songs_deleted,
       '歌单+' || coalesce(a, 0) || '-' || coalesce(d, 0) || '/歌曲+' || coalesce(sa, 0) || '-' || coalesce(sd, 0)
           AS banner
FROM days LEFT JOIN totals ON days.day = totals.day
