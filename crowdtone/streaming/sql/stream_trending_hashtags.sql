-- Each hour's five fastest-growing hashtags.
-- uses: post_hashtags rated_posts
WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, tag, count(*) AS n_posts, avg(ratings) AS mean_rating
    FROM post_hashtags JOIN rated_posts USING (post_id) GROUP BY ALL
), grown AS (
    SELECT *, n_posts - coalesce(earlier, 0) AS growth
    FROM hours LEFT JOIN (SELECT hour_start + INTERVAL 1 HOUR AS hour_start, tag, n_posts AS earlier
        FROM hours) USING (hour_start, tag)
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY growth DESC, tag))::INT AS rank, tag, n_posts,
    growth, mean_rating
FROM grown WHERE growth > 0 QUALIFY rank <= 5
