WITH @backfill
SELECT * FROM mlog
