-- Ratings with hashtags counted.
-- uses: tag_uses lexicon_scores rated_posts
WITH added AS (
    SELECT post_id, count(*) AS n, sum(score) AS extra FROM tag_uses JOIN lexicon_scores ON term = tag
    WHERE lexicon = 'hashtag' AND starts_with(tag, '#') GROUP BY post_id
), sums AS (
    SELECT post_id, coalesce(n, 0) AS n_scored_tags, s1, s2 + coalesce(extra, 0) AS s2, s3, s4, ratings AS plain
    FROM rated_posts LEFT JOIN added USING (post_id)
)
SELECT post_id, n_scored_tags, s2::DOUBLE AS score_hashtag,
    sign(len(list_filter([s1, s2, s3, s4], lambda s: s > 0)) - if(s2 < 0, 2, 0))::DOUBLE AS ratings,
        ratings <> plain AS changed
FROM sums
