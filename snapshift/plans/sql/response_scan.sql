WITH @status,
obj AS (
    SELECT *, CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS jb
    FROM att
)
SELECT request_id, seq, snapshot_date, kind, fetched_at,
       json_extract_string(jb, '$.code') AS code,
       CASE WHEN json_type(jb, '$.more') = 'BOOLEAN' THEN json_extract_string(jb, '$.more') = 'true' END AS more,
       CAST(CASE
            WHEN kind = 'playlist_list' AND json_type(jb, '$.playlist') = 'ARRAY'
                THEN json_array_length(jb, '$.playlist')
            WHEN kind = 'playlist_detail' AND json_type(jb, '$.playlist.trackIds') = 'ARRAY'
                THEN json_array_length(jb, '$.playlist.trackIds')
            WHEN kind = 'song_detail' AND json_type(jb, '$.songs') = 'ARRAY'
                THEN json_array_length(jb, '$.songs') END AS INTEGER) AS items
FROM obj
