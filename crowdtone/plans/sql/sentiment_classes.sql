-- The three classes and their ratings.
SELECT * FROM (VALUES ('positive', 1), ('negative', -1), ('neutral', 0)) AS classes(sentiment, side)
