WITH @days
SELECT * FROM playlist_snaps WHERE snapshot_date = (SELECT d FROM c)
