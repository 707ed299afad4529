WITH @feed
SELECT * FROM q3
