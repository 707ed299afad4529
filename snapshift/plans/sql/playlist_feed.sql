WITH @feed
SELECT * FROM q1
