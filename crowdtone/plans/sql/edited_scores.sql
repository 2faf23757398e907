-- The exact scores after all edits.
-- uses: accepted_edits lexicon_scores
SELECT lexicon, term, score, edit_id
FROM (SELECT * FROM lexicon_scores UNION ALL BY NAME SELECT * FROM accepted_edits)
QUALIFY row_number() OVER (PARTITION BY lexicon, term ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
    AND score IS NOT NULL
