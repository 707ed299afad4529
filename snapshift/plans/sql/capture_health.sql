WITH @status,
o AS (
    SELECT *, CASE WHEN accepted_seq IS NOT NULL THEN 'accepted' WHEN attempts >= 5 THEN 'exhausted'
                   ELSE 'pending' END AS outcome
    FROM outcomes
),
r AS (
    SELECT snapshot_date, kind, count(*) AS requests,
           count(*) FILTER (WHERE outcome = 'accepted') AS accepted,
           count(*) FILTER (WHERE outcome = 'exhausted') AS exhausted,
           count(*) FILTER (WHERE outcome = 'pending') AS pending
    FROM o GROUP BY snapshot_date, kind
),
a AS (
    SELECT snapshot_date, kind, count(*) AS attempts,
           count(*) FILTER (WHERE status = 'malformed') AS malformed,
           count(*) FILTER (WHERE status = 'bad_code') AS bad_code,
           count(*) FILTER (WHERE status = 'truncated') AS truncated
    FROM st GROUP BY snapshot_date, kind
),
blocked AS (SELECT DISTINCT snapshot_date FROM o WHERE outcome <> 'accepted')
SELECT r.snapshot_date, r.kind, CAST(requests AS BIGINT) AS requests, CAST(accepted AS BIGINT) AS accepted,
       CAST(exhausted AS BIGINT) AS exhausted, CAST(pending AS BIGINT) AS pending,
       CAST(attempts AS BIGINT) AS attempts, CAST(malformed AS BIGINT) AS malformed,
       CAST(bad_code AS BIGINT) AS bad_code, CAST(truncated AS BIGINT) AS truncated,
       r.snapshot_date NOT IN (SELECT snapshot_date FROM blocked) AS ready
FROM r JOIN a ON r.snapshot_date = a.snapshot_date AND r.kind = a.kind
