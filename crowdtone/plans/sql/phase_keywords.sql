-- The terms most typical of each phase name.
-- uses: posts_in_phases tokenize_posts
WITH members AS (SELECT DISTINCT phase, post_id FROM posts_in_phases),
held AS (SELECT DISTINCT phase, post_id, term FROM members JOIN tokenize_posts USING (post_id)),
scaled AS (
    SELECT phase, term, n_posts, pool, n_posts * pool - size * overall AS surplus
    FROM (SELECT phase, term, count(*) AS n_posts FROM held GROUP BY ALL)
    JOIN (SELECT term, count(DISTINCT post_id) AS overall FROM held GROUP BY ALL) USING (term)
    JOIN (SELECT phase, count(*) AS size, (SELECT count(DISTINCT post_id) FROM members) AS pool FROM members
        GROUP BY phase) USING (phase)
)
SELECT phase, (row_number() OVER (PARTITION BY phase ORDER BY surplus DESC, term))::INT AS rank, term, n_posts,
    surplus / pool AS excess
FROM scaled WHERE surplus > 0 QUALIFY rank <= 10
