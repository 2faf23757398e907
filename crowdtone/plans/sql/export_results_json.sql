-- The result log as JSON objects.
-- uses: stream_sentiment
SELECT batch_id, json_object('Tweet', Tweet, 'ratings', ratings, 'place', place)::VARCHAR AS value FROM stream_sentiment
