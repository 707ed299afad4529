WITH @status
SELECT * FROM detail
