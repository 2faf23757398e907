-- The rated posts under each of their topics.
-- uses: rated_posts track_keywords
SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS day FROM rated_posts JOIN track_keywords USING (post_id)
