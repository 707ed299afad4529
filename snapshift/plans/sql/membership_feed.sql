WITH @feed
SELECT * FROM q2
