WITH @status,
cut AS (
    SELECT snapshot_date, pid, tail, unnest(generate_series(0, CAST(ceil(len(tail) / 500.0) AS BIGINT) - 1)) AS k
    FROM tails WHERE len(tail) > 0
)
SELECT snapshot_date, pid, CAST(k AS INTEGER) AS batch_no,
       array_to_string(list_slice(tail, k * 500 + 1, k * 500 + 500), ',') AS ids,
       CAST(len(list_slice(tail, k * 500 + 1, k * 500 + 500)) AS INTEGER) AS n_ids
FROM cut
