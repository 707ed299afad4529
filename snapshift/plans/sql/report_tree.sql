WITH @feed,
nested AS (
    SELECT change_date, pid,
           list({'sid': sid, 'change_type': change_type, 'old_name': old_name, 'new_name': new_name,
                 'old_available': old_available, 'new_available': new_available}
                ORDER BY CASE change_type WHEN 'ADD' THEN 0 WHEN 'DEL' THEN 1 ELSE 2 END, sid) AS items
    FROM items GROUP BY change_date, pid
)
SELECT q1.*, coalesce(n.items, []) AS items
FROM q1 LEFT JOIN nested AS n ON q1.pid = n.pid AND q1.change_date = n.change_date
