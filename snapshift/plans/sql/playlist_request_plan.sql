WITH @status
SELECT DISTINCT snapshot_date, e.id AS pid,
       replace('https://music.example.com/api/v6/playlist/detail?id={id}', '{id}', CAST(e.id AS VARCHAR)) AS url
FROM (SELECT snapshot_date, unnest(b.playlist) AS e FROM lists)
