-- Each batch's different texts and places.
-- uses: tracked_deliveries
SELECT batch_id, text, place, count(*) AS n_posts FROM tracked_deliveries GROUP BY ALL
