-- Each text at most once an hour.
-- uses: rated_posts
WITH RECURSIVE copies AS MATERIALIZED (
    SELECT post_id, received_at, ratings, min(post_id) OVER (PARTITION BY text) AS text_id,
        count(*) OVER (PARTITION BY text) AS n,
        row_number() OVER (PARTITION BY text ORDER BY received_at, post_id) AS nth
    FROM rated_posts
), reported AS (
    SELECT text_id, nth, received_at FROM copies WHERE nth = 1
    UNION ALL
    SELECT copies.text_id, min(copies.nth), min(copies.received_at)
    FROM reported JOIN copies ON copies.text_id = reported.text_id AND copies.received_at >= reported.received_at
        + INTERVAL 1 HOUR
    GROUP BY copies.text_id
)
SELECT post_id, received_at, ratings,
    coalesce(lead(nth) OVER (PARTITION BY text_id ORDER BY nth), n + 1) - nth - 1 AS n_suppressed
FROM copies SEMI JOIN reported USING (text_id, nth)
