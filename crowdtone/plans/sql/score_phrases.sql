-- A piece-by-piece walk that takes the longest phrase at each step.
-- uses: post_pieces tokenize_posts lexicon_scores rated_posts
WITH RECURSIVE entries AS (SELECT term, score FROM lexicon_scores WHERE lexicon = 'phrase'),
runs AS (
    SELECT post_id, pos, nth, term || ' ' || lead(term) OVER w AS two,
        term || ' ' || lead(term) OVER w || ' ' || lead(term, 2) OVER w AS three
    FROM post_pieces WINDOW w AS (PARTITION BY post_id ORDER BY nth)
), steps AS MATERIALIZED (
    SELECT post_id, nth, CASE WHEN c.term IS NOT NULL THEN 3 WHEN b.term IS NOT NULL THEN 2 ELSE 1 END AS width,
        coalesce(c.score, b.score, a.score, 0) AS score
    FROM runs LEFT JOIN tokenize_posts AS token USING (post_id, pos)
    LEFT JOIN entries AS a ON a.term = token.term LEFT JOIN entries AS b ON b.term = two
    LEFT JOIN entries AS c ON c.term = three
), wide AS MATERIALIZED (SELECT * FROM steps WHERE width > 1),
taken AS (
    SELECT post_id, min(nth) AS nth, arg_min(width, nth) AS width FROM wide GROUP BY post_id
    UNION ALL
    SELECT wide.post_id, min(wide.nth), arg_min(wide.width, wide.nth)
    FROM taken JOIN wide ON wide.post_id = taken.post_id AND wide.nth >= taken.nth + taken.width GROUP BY wide.post_id
), visited AS (
    SELECT * FROM steps
    ANTI JOIN taken ON taken.post_id = steps.post_id AND steps.nth > taken.nth AND steps.nth < taken.nth + taken.width
)
SELECT post_id, count(*) FILTER (width > 1) AS n_phrases, s3::DOUBLE AS score_phrase,
    coalesce(sum(score), 0)::DOUBLE AS score_with_phrases
FROM rated_posts LEFT JOIN visited USING (post_id) GROUP BY post_id, s3
