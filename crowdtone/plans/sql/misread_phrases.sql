-- Phrases whose word-by-word score has the wrong sign.
-- uses: lexicon_scores stop_words accepted_posts
WITH entries AS (SELECT term, score FROM lexicon_scores WHERE lexicon = 'phrase'),
usable AS (
    SELECT term AS piece, score AS piece_score FROM entries
    WHERE NOT regexp_matches(term, '^(t\.|http|@|#)') AND term NOT IN (SELECT word FROM stop_words)
), phrases AS (
    SELECT term, score, coalesce(sum(piece_score), 0) AS by_word
    FROM (SELECT *, unnest(string_split(lower(term), ' ')) AS piece FROM entries WHERE contains(term, ' '))
    LEFT JOIN usable USING (piece) GROUP BY term, score
), texts AS (
    SELECT regexp_replace(' ' || lower(text) || ' ', ' +', ' ', 'g') AS padded FROM accepted_posts
)
SELECT term, score::DOUBLE AS listed_score, by_word::DOUBLE AS word_score, count(padded) AS n_posts
FROM phrases LEFT JOIN texts ON contains(padded, ' ' || term || ' ')
WHERE sign(score) <> sign(by_word) GROUP BY ALL
