-- Prolific authors with the signs of automation.
-- uses: rated_posts
WITH days AS (
    SELECT user_id, count(DISTINCT floor(epoch(ts) / 3600)) AS n_hours
    FROM rated_posts GROUP BY user_id, floor(epoch(ts) / 86400)
)
SELECT user_id, count(*) AS n_posts, count(DISTINCT text) AS n_texts, most_hours_in_a_day, avg(ratings) AS mean_rating,
    most_hours_in_a_day >= 20 OR 2 * n_texts <= n_posts AS is_suspect
FROM rated_posts JOIN (SELECT user_id, max(n_hours) AS most_hours_in_a_day FROM days GROUP BY user_id) USING (user_id)
GROUP BY user_id, most_hours_in_a_day HAVING count(*) >= 20
