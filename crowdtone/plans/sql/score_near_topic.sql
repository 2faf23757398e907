-- Ratings on the tokens near each topic's name.
-- uses: phrase_matches post_pieces tokenize_posts lexicon_scores rated_by_topic
WITH anchors AS (
    SELECT post_id, topic, pos AS anchor FROM post_pieces JOIN phrase_matches USING (post_id)
    WHERE list_has_any(regexp_extract_all(lower(term), '[\p{L}\p{N}_]+'), wanted)
), near AS (
    SELECT DISTINCT post_id, topic, pos, term FROM tokenize_posts JOIN anchors USING (post_id)
    WHERE abs(pos - anchor) <= 5
), sums AS (
    SELECT post_id, topic, ratings, count(DISTINCT pos) AS n_near,
        coalesce(sum(score) FILTER (lexicon = 'emotion'), 0) AS s1,
        coalesce(sum(score) FILTER (lexicon = 'hashtag'), 0) AS s2,
        coalesce(sum(score) FILTER (lexicon = 'phrase'), 0) AS s3,
        coalesce(sum(score) FILTER (lexicon = 'affect'), 0) AS s4
    FROM (SELECT post_id, topic, ratings FROM rated_by_topic)
    LEFT JOIN near USING (post_id, topic) LEFT JOIN lexicon_scores USING (term) GROUP BY ALL
)
SELECT post_id, topic, n_near,
    sign(len(list_filter([s1, s2, s3, s4], lambda s: s > 0)) - if(s2 < 0, 2, 0))::DOUBLE AS ratings_near, ratings
FROM sums
