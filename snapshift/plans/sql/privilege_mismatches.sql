WITH @status
SELECT request_id, seq, snapshot_date,
       CAST(CASE WHEN json_type(body, '$.songs') = 'ARRAY' THEN json_array_length(body, '$.songs') ELSE 0 END AS INTEGER)
           AS n_songs,
       CAST(CASE WHEN json_type(body, '$.privileges') = 'ARRAY' THEN json_array_length(body, '$.privileges') ELSE 0 END
            AS INTEGER) AS n_privileges
FROM st
WHERE kind = 'song_detail' AND status = 'ok'
  AND coalesce(json_array_length(body, '$.songs'), 0) <> coalesce(json_array_length(body, '$.privileges'), 0)
