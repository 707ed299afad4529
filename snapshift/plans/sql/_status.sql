-- Distinct attempts with their validation status, request outcomes, and the next
-- pending capture day (the earliest response day after the latest stored snapshot).
att AS (SELECT DISTINCT request_id, seq, snapshot_date, kind, fetched_at, body FROM api_responses),
st AS (
    SELECT *,
           CASE
               WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed'
               WHEN json_extract_string(body, '$.code') IS DISTINCT FROM '200' THEN 'bad_code'
               WHEN kind = 'playlist_list'
                    AND (json_type(body, '$.more') IS DISTINCT FROM 'BOOLEAN'
                         OR json_extract_string(body, '$.more') <> 'false') THEN 'truncated'
               ELSE 'ok'
           END AS status
    FROM att
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS try FROM st
),
outcomes AS (
    SELECT request_id, min(snapshot_date) AS snapshot_date, min(kind) AS kind,
           CAST(count(*) AS BIGINT) AS attempts,
           min(seq) FILTER (WHERE status = 'ok' AND try <= 5) AS accepted_seq
    FROM ranked GROUP BY request_id
),
cdays AS (
    SELECT snapshot_date AS d FROM playlist_snaps
    UNION SELECT snapshot_date FROM song_snaps
    UNION SELECT snapshot_date FROM member_snaps
),
pend AS (
    SELECT coalesce(
        (SELECT min(snapshot_date) FROM api_responses WHERE snapshot_date > (SELECT max(d) FROM cdays)),
        (SELECT max(snapshot_date) FROM api_responses)) AS d
),
acc AS (
    SELECT st.* FROM st JOIN outcomes AS o ON st.request_id = o.request_id AND st.seq = o.accepted_seq
    WHERE st.snapshot_date = (SELECT d FROM pend)
),
lists AS (
    SELECT snapshot_date, request_id, seq,
           json_transform(body, '{"playlist": [{"id": "BIGINT", "name": "VARCHAR", "subscribed": "BOOLEAN",
                                  "trackCount": "BIGINT", "coverImgUrl": "VARCHAR"}]}') AS b
    FROM acc WHERE kind = 'playlist_list'
),
details AS (
    SELECT snapshot_date, request_id, seq,
           json_transform(body, '{"playlist": {"id": "BIGINT", "name": "VARCHAR",
                                  "tracks": [{"id": "BIGINT", "name": "VARCHAR"}], "trackIds": [{"id": "BIGINT"}]},
                                  "privileges": [{"st": "INTEGER"}]}') AS b
    FROM acc WHERE kind = 'playlist_detail'
),
songbodies AS (
    SELECT snapshot_date, request_id, seq,
           json_transform(body, '{"songs": [{"id": "BIGINT", "name": "VARCHAR"}], "privileges": [{"st": "INTEGER"}]}') AS b
    FROM acc WHERE kind = 'song_detail'
),
inline AS (
    SELECT snapshot_date, request_id, seq, b.playlist.id AS pid, CAST(pos AS INTEGER) AS pos,
           b.playlist.tracks[pos + 1].id AS sid, b.playlist.tracks[pos + 1].name AS name,
           CASE WHEN pos < coalesce(len(b.privileges), 0)
                THEN coalesce(b.privileges[pos + 1].st >= 0, false) END AS available
    FROM (SELECT *, unnest(generate_series(0, coalesce(len(b.playlist.tracks), 0) - 1)) AS pos FROM details)
),
detail AS (
    SELECT snapshot_date, request_id, seq, CAST(pos AS INTEGER) AS pos,
           b.songs[pos + 1].id AS sid, b.songs[pos + 1].name AS name,
           CASE WHEN pos < coalesce(len(b.privileges), 0)
                THEN coalesce(b.privileges[pos + 1].st >= 0, false) END AS available
    FROM (SELECT *, unnest(generate_series(0, coalesce(len(b.songs), 0) - 1)) AS pos FROM songbodies)
),
tails AS (
    SELECT snapshot_date, b.playlist.id AS pid,
           list_slice([x.id FOR x IN coalesce(b.playlist.trackIds, [])],
                      coalesce(len(b.playlist.tracks), 0) + 1, len(coalesce(b.playlist.trackIds, []))) AS tail,
           [x.id FOR x IN coalesce(b.playlist.tracks, [])] AS head
    FROM details
)
