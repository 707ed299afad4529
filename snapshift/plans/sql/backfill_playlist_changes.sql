WITH @backfill
SELECT * FROM plog
