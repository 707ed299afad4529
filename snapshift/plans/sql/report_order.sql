WITH @feed,
b AS (
    SELECT change_date, pid,
           CAST(CASE change_type WHEN 'ADD' THEN 0 WHEN 'DEL' THEN 1 ELSE 2 END
                + CASE WHEN subscribed THEN 3 ELSE 0 END AS INTEGER) AS bucket
    FROM q1
)
SELECT change_date, pid, bucket,
       CAST(row_number() OVER (PARTITION BY change_date ORDER BY bucket, pid) AS INTEGER) AS position
FROM b
