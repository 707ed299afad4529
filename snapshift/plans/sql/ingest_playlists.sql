WITH @status
SELECT snapshot_date, e.id AS pid, e.name AS name, e.subscribed AS subscribed, e.trackCount AS track_count,
       e.coverImgUrl AS cover_url
FROM (SELECT snapshot_date, unnest(b.playlist) AS e FROM lists)
