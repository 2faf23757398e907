-- The different hashtags of each accepted post.
-- uses: tag_uses
SELECT DISTINCT post_id, tag FROM tag_uses WHERE starts_with(tag, '#')
