-- Every accepted post's four sums.
-- uses: rate_posts
SELECT post_id, score_emotion, score_hashtag, score_phrase, score_affect FROM rate_posts
