-- Accepted posts with their exact sums s1 to s4 and their rating.
-- uses: accepted_posts tokenize_posts lexicon_scores sentiment_classes
WITH sums AS (
    SELECT post_id,
        coalesce(sum(score) FILTER (lexicon = 'emotion'), 0) AS s1,
        coalesce(sum(score) FILTER (lexicon = 'hashtag'), 0) AS s2,
        coalesce(sum(score) FILTER (lexicon = 'phrase'), 0) AS s3,
        coalesce(sum(score) FILTER (lexicon = 'affect'), 0) AS s4
    FROM accepted_posts LEFT JOIN tokenize_posts USING (post_id) LEFT JOIN lexicon_scores USING (term)
    GROUP BY post_id
), voted AS (
    SELECT *, sign(len(list_filter([s1, s2, s3, s4], lambda s: s > 0)) - if(s2 < 0, 2, 0))::DOUBLE AS ratings FROM sums
)
SELECT * EXCLUDE (side) FROM accepted_posts JOIN voted USING (post_id) JOIN sentiment_classes ON side = ratings
