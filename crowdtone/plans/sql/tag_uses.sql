-- Every occurrence of a hashtag or mention in an accepted post.
-- uses: accepted_posts
SELECT post_id, unnest(regexp_extract_all(lower(text), '[#@][\p{L}\p{N}_]+')) AS tag FROM accepted_posts
