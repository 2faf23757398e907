-- Prompt replies with their parents.
-- uses: rated_posts
SELECT reply.post_id AS reply_id, parent.post_id AS parent_id,
    (epoch_us(reply.ts) - epoch_us(parent.ts)) // 1000000 AS delay_seconds,
    reply.ratings AS reply_ratings, parent.ratings AS parent_ratings,
    CASE sign(reply.ratings * parent.ratings) WHEN 1 THEN 'same' WHEN -1 THEN 'opposite' ELSE 'unclear' END AS reaction
FROM rated_posts AS reply JOIN rated_posts AS parent ON parent.post_id = reply.reply_to_id
WHERE reply.post_id <> parent.post_id AND reply.ts BETWEEN parent.ts AND parent.ts + INTERVAL 1 HOUR
