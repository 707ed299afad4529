WITH @backfill,
s AS (
    SELECT sid, count(*) AS days_logged,
           count(*) FILTER (WHERE change_type = 'ADD') AS times_added,
           count(*) FILTER (WHERE change_type = 'DEL') AS times_deleted,
           count(*) FILTER (WHERE change_type = 'CHG' AND old_name IS DISTINCT FROM new_name) AS renames,
           count(*) FILTER (WHERE change_type = 'CHG' AND old_available IS DISTINCT FROM new_available)
               AS availability_flips
    FROM slog GROUP BY sid
),
m AS (
    SELECT sid, count(*) FILTER (WHERE change_type = 'ADD') AS memberships_gained,
           count(*) FILTER (WHERE change_type = 'DEL') AS memberships_lost
    FROM mlog GROUP BY sid
)
SELECT coalesce(s.sid, m.sid) AS sid,
       CAST(coalesce(days_logged, 0) AS BIGINT) AS days_logged,
       CAST(coalesce(times_added, 0) AS BIGINT) AS times_added,
       CAST(coalesce(times_deleted, 0) AS BIGINT) AS times_deleted,
       CAST(coalesce(renames, 0) AS BIGINT) AS renames,
       CAST(coalesce(availability_flips, 0) AS BIGINT) AS availability_flips,
       CAST(coalesce(memberships_gained, 0) AS BIGINT) AS memberships_gained,
       CAST(coalesce(memberships_lost, 0) AS BIGINT) AS memberships_lost
FROM s FULL OUTER JOIN m ON s.sid = m.sid
