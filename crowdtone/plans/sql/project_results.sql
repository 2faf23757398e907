-- Every rated post as a result.
-- uses: rated_posts label_place
SELECT text AS Tweet, ratings, place FROM rated_posts JOIN label_place USING (post_id)
