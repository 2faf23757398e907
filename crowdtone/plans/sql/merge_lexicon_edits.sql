-- The lexicon table after all edits.
-- uses: edited_scores
SELECT * REPLACE (score::DOUBLE AS score) FROM edited_scores
