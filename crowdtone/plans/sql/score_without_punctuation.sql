-- Ratings on pieces stripped of outer punctuation.
-- uses: rated_posts lexicon_scores stop_words
WITH tokens AS (
    SELECT post_id, regexp_replace(piece, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') AS term
    FROM (SELECT post_id, unnest(regexp_split_to_array(lower(text), '[ \t\r\n\x{A0}]')) AS piece FROM rated_posts)
    WHERE NOT regexp_matches(piece, '^(t\.|http|@|#)') AND term <> '' AND term NOT IN (SELECT word FROM stop_words)
), sums AS (
    SELECT post_id, ratings AS plain,
        coalesce(sum(score) FILTER (lexicon = 'emotion'), 0) AS s1,
        coalesce(sum(score) FILTER (lexicon = 'hashtag'), 0) AS s2,
        coalesce(sum(score) FILTER (lexicon = 'phrase'), 0) AS s3,
        coalesce(sum(score) FILTER (lexicon = 'affect'), 0) AS s4
    FROM (SELECT post_id, ratings FROM rated_posts) LEFT JOIN tokens USING (post_id)
        LEFT JOIN lexicon_scores USING (term)
    GROUP BY ALL
)
SELECT post_id, (SELECT count(*) FROM tokens WHERE tokens.post_id = sums.post_id) AS n_tokens,
    s1::DOUBLE AS score_emotion, s2::DOUBLE AS score_hashtag, s3::DOUBLE AS score_phrase, s4::DOUBLE AS score_affect,
    sign(len(list_filter([s1, s2, s3, s4], lambda s: s > 0)) - if(s2 < 0, 2, 0))::DOUBLE AS ratings,
        ratings <> plain AS changed
FROM sums
