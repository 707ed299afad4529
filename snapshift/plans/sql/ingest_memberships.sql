WITH @status
SELECT snapshot_date, unnest(list_concat(head, tail)) AS sid, pid FROM tails
