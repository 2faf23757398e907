-- The lexicon table.
-- uses: lexicon_scores
SELECT lexicon, term, score::DOUBLE AS score, if(score < 0, 'negative', 'positive') AS sentiment FROM lexicon_scores
