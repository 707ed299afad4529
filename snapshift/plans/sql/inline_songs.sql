WITH @status
SELECT * FROM inline
