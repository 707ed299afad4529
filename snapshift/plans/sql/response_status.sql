WITH @status
SELECT request_id, seq, snapshot_date, kind, status FROM st
