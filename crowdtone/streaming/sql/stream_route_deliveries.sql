-- One record per post, with its route.
-- uses: first_deliveries
SELECT post_id, ts, received_at, n_deliveries, if(received_at > ts + INTERVAL 10 MINUTES, 'late', 'on_time') AS route
FROM first_deliveries JOIN (SELECT post_id, count(*) AS n_deliveries FROM posts GROUP BY ALL) USING (post_id)
