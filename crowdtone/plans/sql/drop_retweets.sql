-- The deliveries with a text that is no retweet.
SELECT * FROM posts WHERE text NOT LIKE 'RT%'
