-- The emotion terms that contain 'angry'.
-- uses: lexicon_scores
SELECT term, score::DOUBLE AS score FROM lexicon_scores WHERE lexicon = 'emotion' AND contains(term, 'angry')
