-- Pieces that are no stop word.
-- uses: post_pieces stop_words
SELECT post_id, pos, term FROM post_pieces WHERE term NOT IN (SELECT word FROM stop_words)
