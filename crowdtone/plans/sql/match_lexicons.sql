-- Every token that a lexicon scores.
-- uses: tokenize_posts lexicon_scores
SELECT post_id, pos, term, lexicon, score::DOUBLE AS score FROM tokenize_posts JOIN lexicon_scores USING (term)
