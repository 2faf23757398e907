-- Terms on whose sign the lexicons disagree.
-- uses: lexicon_scores tokenize_posts rated_posts
WITH disputed AS (
    SELECT term,
        (max(score) FILTER (lexicon = 'emotion'))::DOUBLE AS score_emotion,
        (max(score) FILTER (lexicon = 'hashtag'))::DOUBLE AS score_hashtag,
        (max(score) FILTER (lexicon = 'phrase'))::DOUBLE AS score_phrase,
        (max(score) FILTER (lexicon = 'affect'))::DOUBLE AS score_affect
    FROM lexicon_scores GROUP BY term HAVING max(score) > 0 AND min(score) < 0
)
SELECT disputed.*, count(DISTINCT post_id) AS n_posts, count(DISTINCT post_id) FILTER (ratings = 0) AS n_neutral
FROM disputed LEFT JOIN tokenize_posts USING (term) LEFT JOIN rated_posts USING (post_id) GROUP BY ALL
