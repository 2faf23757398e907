-- Ratings with the lexicons of each post's arrival day.
-- uses: accepted_edits lexicon_scores tokenize_posts accepted_posts
WITH dated AS (SELECT post_id, (received_at AT TIME ZONE 'UTC')::DATE AS lexicon_day FROM accepted_posts),
known AS (
    SELECT * FROM (SELECT DISTINCT lexicon_day FROM dated)
    JOIN (SELECT * FROM lexicon_scores UNION ALL BY NAME SELECT * FROM accepted_edits)
        ON edited_at IS NULL OR (edited_at AT TIME ZONE 'UTC')::DATE < lexicon_day
), daily AS (
    SELECT lexicon_day, lexicon, term, score FROM known
    QUALIFY row_number() OVER (PARTITION BY lexicon_day, lexicon, term
        ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
), sums AS (
    SELECT post_id, lexicon_day,
        coalesce(sum(score) FILTER (lexicon = 'emotion'), 0) AS s1,
        coalesce(sum(score) FILTER (lexicon = 'hashtag'), 0) AS s2,
        coalesce(sum(score) FILTER (lexicon = 'phrase'), 0) AS s3,
        coalesce(sum(score) FILTER (lexicon = 'affect'), 0) AS s4
    FROM dated LEFT JOIN tokenize_posts USING (post_id) LEFT JOIN daily USING (lexicon_day, term) GROUP BY ALL
)
SELECT post_id, lexicon_day, coalesce(n, 0) AS n_edits,
    sign(len(list_filter([s1, s2, s3, s4], lambda s: s > 0)) - if(s2 < 0, 2, 0))::DOUBLE AS ratings
FROM sums LEFT JOIN (SELECT lexicon_day, count(edit_id) AS n FROM known GROUP BY ALL) USING (lexicon_day)
