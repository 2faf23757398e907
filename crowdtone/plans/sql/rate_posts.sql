-- The rated posts.
-- uses: rated_posts
SELECT post_id, ts, user_id,
    s1::DOUBLE AS score_emotion, s2::DOUBLE AS score_hashtag, s3::DOUBLE AS score_phrase, s4::DOUBLE AS score_affect,
    ratings, sentiment
FROM rated_posts
