-- Captured days over the three snapshot tables; cur is the latest, prev its baseline.
days AS (
    SELECT snapshot_date AS d FROM playlist_snaps
    UNION SELECT snapshot_date FROM song_snaps
    UNION SELECT snapshot_date FROM member_snaps
),
c AS (SELECT max(d) AS d FROM days),
p AS (SELECT max(d) AS d FROM days WHERE d < (SELECT d FROM c)),
pp AS (SELECT DISTINCT pid, name FROM playlist_snaps WHERE snapshot_date = (SELECT d FROM p)),
cp AS (SELECT DISTINCT pid, name FROM playlist_snaps WHERE snapshot_date = (SELECT d FROM c)),
ps AS (SELECT DISTINCT sid, name, available FROM song_snaps WHERE snapshot_date = (SELECT d FROM p)),
cs AS (SELECT DISTINCT sid, name, available FROM song_snaps WHERE snapshot_date = (SELECT d FROM c)),
pm AS (SELECT DISTINCT sid, pid FROM member_snaps WHERE snapshot_date = (SELECT d FROM p)),
cm AS (SELECT DISTINCT sid, pid FROM member_snaps WHERE snapshot_date = (SELECT d FROM c))
