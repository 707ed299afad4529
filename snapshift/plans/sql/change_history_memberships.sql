WITH @backfill
SELECT * FROM mlog
UNION ALL
SELECT * FROM past_member_changes AS l
WHERE NOT EXISTS (SELECT 1 FROM mlog AS r WHERE r.change_date = l.change_date AND r.sid = l.sid AND r.pid = l.pid)
