-- The posts whose sums the edits change.
-- uses: edited_scores tokenize_posts rated_posts
WITH sums AS (
    SELECT post_id, old_sums, old_ratings,
        coalesce(sum(score) FILTER (lexicon = 'emotion'), 0) AS s1,
        coalesce(sum(score) FILTER (lexicon = 'hashtag'), 0) AS s2,
        coalesce(sum(score) FILTER (lexicon = 'phrase'), 0) AS s3,
        coalesce(sum(score) FILTER (lexicon = 'affect'), 0) AS s4
    FROM (SELECT post_id, [s1, s2, s3, s4] AS old_sums, ratings AS old_ratings FROM rated_posts)
    LEFT JOIN tokenize_posts USING (post_id) LEFT JOIN edited_scores USING (term) GROUP BY ALL
)
SELECT post_id,
    s1::DOUBLE AS score_emotion, s2::DOUBLE AS score_hashtag, s3::DOUBLE AS score_phrase, s4::DOUBLE AS score_affect,
    old_ratings, sign(len(list_filter([s1, s2, s3, s4], lambda s: s > 0)) - if(s2 < 0, 2, 0))::DOUBLE AS new_ratings
FROM sums WHERE [s1, s2, s3, s4] <> old_sums
