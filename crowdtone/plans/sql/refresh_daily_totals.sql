-- Daily totals, computed from all posts at once.
-- uses: rated_posts
SELECT day,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral,
    count(*) FILTER ((received_at AT TIME ZONE 'UTC')::DATE > day) AS n_arrived_later, max(received_at) AS last_arrival
FROM (SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS day FROM rated_posts) GROUP BY day
