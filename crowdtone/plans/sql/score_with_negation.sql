-- Ratings with negated tokens flipped.
-- uses: post_pieces tokenize_posts lexicon_scores accepted_posts
WITH marked AS (
    SELECT post_id, pos, coalesce(bool_or(term IN ('not', 'no', 'never') OR ends_with(term, 'n''t'))
        OVER (PARTITION BY post_id ORDER BY pos ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), false) AS negated
    FROM post_pieces
), matches AS (
    SELECT post_id, pos, negated, lexicon, if(negated, -score, score) AS score
    FROM tokenize_posts JOIN marked USING (post_id, pos) JOIN lexicon_scores USING (term)
), sums AS (
    SELECT post_id, count(DISTINCT pos) FILTER (negated) AS n_negated,
        coalesce(sum(score) FILTER (lexicon = 'emotion'), 0) AS s1,
        coalesce(sum(score) FILTER (lexicon = 'hashtag'), 0) AS s2,
        coalesce(sum(score) FILTER (lexicon = 'phrase'), 0) AS s3,
        coalesce(sum(score) FILTER (lexicon = 'affect'), 0) AS s4
    FROM accepted_posts LEFT JOIN matches USING (post_id) GROUP BY post_id
)
SELECT post_id, n_negated,
    s1::DOUBLE AS score_emotion, s2::DOUBLE AS score_hashtag, s3::DOUBLE AS score_phrase, s4::DOUBLE AS score_affect,
    sign(len(list_filter([s1, s2, s3, s4], lambda s: s > 0)) - if(s2 < 0, 2, 0))::DOUBLE AS ratings
FROM sums
