-- The mean standard score of each post's four densities.
-- uses: post_sums tokenize_posts
WITH densities AS (
    SELECT post_id, lexicon, coalesce(n, 0) AS n_tokens, coalesce(total::DOUBLE / n, 0) AS density
    FROM post_sums LEFT JOIN (SELECT post_id, count(*) AS n FROM tokenize_posts GROUP BY ALL) USING (post_id)
), standard AS (
    SELECT *, CASE WHEN min(density) OVER w = max(density) OVER w THEN 0
        ELSE (density - avg(density) OVER w) / stddev_pop(density) OVER w END AS z
    FROM densities WINDOW w AS (PARTITION BY lexicon)
)
SELECT post_id, n_tokens, avg(z) AS intensity FROM standard GROUP BY ALL
