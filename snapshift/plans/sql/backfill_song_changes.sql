WITH @backfill
SELECT * FROM slog
