-- Every version of every entry, with its exact score.
-- uses: accepted_edits lexicon_scores
WITH changes AS (
    SELECT lexicon, term, score, edited_at AS valid_from FROM accepted_edits
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY lexicon, term, edited_at)
)
SELECT lexicon, term, (row_number() OVER (PARTITION BY lexicon, term ORDER BY valid_from NULLS FIRST))::INT AS version,
    score, valid_from,
    (SELECT min(later.valid_from) FROM changes AS later
        WHERE later.lexicon = opened.lexicon AND later.term = opened.term
        AND (opened.valid_from IS NULL OR later.valid_from > opened.valid_from)) AS valid_to
FROM (SELECT * FROM lexicon_scores UNION ALL BY NAME SELECT * FROM changes WHERE score IS NOT NULL) AS opened
