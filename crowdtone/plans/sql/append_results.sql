-- The log after one archive has been added to it.
-- uses: stream_sentiment
SELECT * FROM stream_sentiment
