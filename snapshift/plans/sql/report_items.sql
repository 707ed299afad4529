WITH @feed
SELECT * FROM items
