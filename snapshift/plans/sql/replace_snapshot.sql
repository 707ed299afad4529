WITH @status
SELECT * FROM playlist_snaps WHERE snapshot_date <> (SELECT d FROM pend)
UNION ALL
SELECT snapshot_date, e.id, e.name, e.subscribed, e.trackCount, e.coverImgUrl
FROM (SELECT snapshot_date, unnest(b.playlist) AS e FROM lists)
