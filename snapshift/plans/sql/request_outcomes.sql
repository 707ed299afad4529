WITH @status
SELECT request_id, snapshot_date, kind, attempts, accepted_seq,
       CASE WHEN accepted_seq IS NOT NULL THEN 'accepted' WHEN attempts >= 5 THEN 'exhausted' ELSE 'pending' END
           AS outcome
FROM outcomes
