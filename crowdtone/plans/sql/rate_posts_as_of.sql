-- Ratings with the scores that held when each post was written.
-- uses: entry_versions tokenize_posts accepted_posts
WITH matches AS (
    SELECT post_id, lexicon, score
    FROM accepted_posts JOIN tokenize_posts USING (post_id) JOIN entry_versions USING (term)
    WHERE coalesce(valid_from <= ts, true) AND coalesce(ts < valid_to, true)
), sums AS (
    SELECT post_id, ts,
        coalesce(sum(score) FILTER (lexicon = 'emotion'), 0) AS s1,
        coalesce(sum(score) FILTER (lexicon = 'hashtag'), 0) AS s2,
        coalesce(sum(score) FILTER (lexicon = 'phrase'), 0) AS s3,
        coalesce(sum(score) FILTER (lexicon = 'affect'), 0) AS s4
    FROM accepted_posts LEFT JOIN matches USING (post_id) GROUP BY ALL
)
SELECT post_id, ts,
    s1::DOUBLE AS score_emotion, s2::DOUBLE AS score_hashtag, s3::DOUBLE AS score_phrase, s4::DOUBLE AS score_affect,
    sign(len(list_filter([s1, s2, s3, s4], lambda s: s > 0)) - if(s2 < 0, 2, 0))::DOUBLE AS ratings
FROM sums
