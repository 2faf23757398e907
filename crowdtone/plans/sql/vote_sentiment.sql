-- Every accepted post's rating.
-- uses: rated_posts
SELECT post_id, ratings, sentiment FROM rated_posts
