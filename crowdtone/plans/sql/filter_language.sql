-- The English deliveries.
SELECT * FROM posts WHERE lang = 'en'
