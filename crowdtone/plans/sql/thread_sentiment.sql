-- Conversations, traced one reply at a time.
-- uses: first_deliveries rated_posts
WITH RECURSIVE links AS MATERIALIZED (
    SELECT post_id, reply_to_id FROM first_deliveries
    WHERE reply_to_id < post_id AND reply_to_id IN (SELECT post_id FROM posts)
), members AS (
    SELECT post_id, post_id AS root_id, 0 AS depth FROM first_deliveries ANTI JOIN links USING (post_id)
    UNION ALL
    SELECT links.post_id, root_id, depth + 1 FROM members JOIN links ON reply_to_id = members.post_id
)
SELECT root_id, count(*) AS n_posts, count(DISTINCT user_id) AS n_authors, max(depth) AS depth,
    max(ratings) FILTER (post_id = root_id) AS root_ratings,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral
FROM members JOIN first_deliveries USING (post_id) LEFT JOIN (SELECT post_id, ratings FROM rated_posts) USING (post_id)
GROUP BY root_id HAVING count(*) > 1
