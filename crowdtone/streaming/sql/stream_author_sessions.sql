-- Each author's sittings.
-- uses: rated_posts
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, post_id) + INTERVAL 30 MINUTES AS opens
    FROM rated_posts
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_posts, sum(ratings)::BIGINT AS net,
    first(ratings ORDER BY ts, post_id) AS first_rating, last(ratings ORDER BY ts, post_id) AS last_rating
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts, post_id) AS sitting FROM marked)
GROUP BY user_id, sitting
