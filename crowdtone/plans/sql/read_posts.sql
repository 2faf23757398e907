-- Every delivery.
SELECT * FROM posts
