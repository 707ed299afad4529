WITH @backfill
SELECT pid, CAST(count(*) AS BIGINT) AS days_logged,
       CAST(count(*) FILTER (WHERE change_type = 'ADD') AS BIGINT) AS times_added,
       CAST(count(*) FILTER (WHERE change_type = 'DEL') AS BIGINT) AS times_deleted,
       CAST(count(*) FILTER (WHERE change_type = 'CHG' AND old_name IS DISTINCT FROM new_name) AS BIGINT) AS renames,
       CAST(sum(songs_added) AS BIGINT) AS songs_added, CAST(sum(songs_deleted) AS BIGINT) AS songs_deleted,
       min(change_date) AS first_change, max(change_date) AS last_change
FROM plog GROUP BY pid
