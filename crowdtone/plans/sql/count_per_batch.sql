-- Accepted deliveries per arrival batch.
-- uses: tracked_deliveries
SELECT batch_id, count(*) AS n_posts FROM tracked_deliveries GROUP BY ALL
