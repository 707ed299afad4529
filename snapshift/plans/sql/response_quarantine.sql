WITH @status
SELECT request_id, seq, snapshot_date, kind, fetched_at, status, body FROM st WHERE status <> 'ok'
