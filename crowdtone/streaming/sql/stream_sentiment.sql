-- The result log.
-- uses: dedup_per_batch lexicon_scores stop_words
WITH tokens AS (
    SELECT * FROM (SELECT text, unnest(string_split(lower(text), ' ')) AS term
        FROM (SELECT DISTINCT text FROM dedup_per_batch))
    WHERE NOT regexp_matches(term, '^(t\.|http|@|#)') AND term NOT IN (SELECT word FROM stop_words)
), sums AS (
    SELECT text,
        coalesce(sum(score) FILTER (lexicon = 'emotion'), 0) AS s1,
        coalesce(sum(score) FILTER (lexicon = 'hashtag'), 0) AS s2,
        coalesce(sum(score) FILTER (lexicon = 'phrase'), 0) AS s3,
        coalesce(sum(score) FILTER (lexicon = 'affect'), 0) AS s4
    FROM tokens JOIN lexicon_scores USING (term) GROUP BY text
)
SELECT batch_id, text AS Tweet,
    coalesce(sign(len(list_filter([s1, s2, s3, s4], lambda s: s > 0)) - if(s2 < 0, 2, 0))::DOUBLE, 0) AS ratings, place
FROM dedup_per_batch LEFT JOIN sums USING (text)
