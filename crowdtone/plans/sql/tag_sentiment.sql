-- Sentiment per hashtag and mention.
-- uses: tag_uses rated_posts
SELECT tag, if(starts_with(tag, '#'), 'hashtag', 'mention') AS kind,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral,
    count(DISTINCT user_id) AS n_authors, avg(ratings) AS mean_rating
FROM (SELECT DISTINCT * FROM tag_uses) JOIN rated_posts USING (post_id) GROUP BY ALL
