-- Each author's flips and longest negative run.
-- uses: rated_posts
WITH ordered AS (
    SELECT *, lag(nullif(ratings, 0) IGNORE NULLS) OVER w AS side_before, count(*) FILTER (ratings >= 0) OVER w AS run
    FROM rated_posts WINDOW w AS (PARTITION BY user_id ORDER BY ts, post_id)
)
SELECT user_id,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral,
    min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (ratings * side_before < 0) AS n_flips,
    max(run_length) AS longest_negative_run
FROM (SELECT *, count(*) FILTER (ratings < 0) OVER (PARTITION BY user_id, run) AS run_length FROM ordered)
GROUP BY user_id
