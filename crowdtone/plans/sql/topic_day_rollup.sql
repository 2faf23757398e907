-- Topics and days with subtotals.
-- uses: rated_by_topic
WITH groups AS (
    SELECT ['topic_day', 'topic', 'day', 'all'][grouping(topic, day) + 1] AS level, topic, day,
        count(DISTINCT post_id) AS n_posts, count(DISTINCT user_id) AS n_authors,
        count(DISTINCT post_id) FILTER (ratings > 0) AS positive,
        count(DISTINCT post_id) FILTER (ratings < 0) AS negative,
        count(DISTINCT post_id) FILTER (ratings = 0) AS neutral
    FROM rated_by_topic GROUP BY CUBE (topic, day) HAVING count(*) > 0
)
SELECT part.*, part.n_posts / whole.n_posts AS share_of_voice
FROM groups AS part JOIN groups AS whole
    ON if(part.level = 'topic_day', whole.level = 'day' AND whole.day = part.day, whole.level = 'all')
