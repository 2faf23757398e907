-- Each scored term with the ratings that would be lower or higher without it.
-- uses: rated_posts tokenize_posts lexicon_scores
WITH remainders AS (
    SELECT term, ratings,
        s1 - coalesce(sum(score) FILTER (lexicon = 'emotion'), 0) AS r1,
        s2 - coalesce(sum(score) FILTER (lexicon = 'hashtag'), 0) AS r2,
        s3 - coalesce(sum(score) FILTER (lexicon = 'phrase'), 0) AS r3,
        s4 - coalesce(sum(score) FILTER (lexicon = 'affect'), 0) AS r4
    FROM rated_posts JOIN tokenize_posts USING (post_id) JOIN lexicon_scores USING (term)
    GROUP BY post_id, term, ratings, s1, s2, s3, s4
), voted AS (
    SELECT *, sign(len(list_filter([r1, r2, r3, r4], lambda s: s > 0)) - if(r2 < 0, 2, 0)) AS remaining FROM remainders
)
SELECT term, count(*) AS n_posts,
    count(*) FILTER (ratings > remaining) AS n_lifted, count(*) FILTER (ratings < remaining) AS n_lowered
FROM voted GROUP BY term
