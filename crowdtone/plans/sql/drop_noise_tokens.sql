-- Pieces that are no link, mention or hashtag.
-- uses: post_pieces
SELECT post_id, pos, term FROM post_pieces WHERE NOT regexp_matches(term, '^(t\.|http|@|#)')
