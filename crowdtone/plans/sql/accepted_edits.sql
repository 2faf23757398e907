-- The edits of known lexicons, once each.
-- uses: lexicon_names
SELECT DISTINCT * FROM lexicon_edits SEMI JOIN lexicon_names USING (lexicon)
