-- The commonest words that no lexicon knows.
-- uses: tokenize_posts lexicon_scores rated_posts
SELECT (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS rank, term, count(*) AS n_posts,
    avg(ratings) AS mean_rating
FROM (SELECT DISTINCT post_id, term FROM tokenize_posts) JOIN rated_posts USING (post_id)
WHERE regexp_full_match(term, '\p{L}+') AND term NOT IN (SELECT term FROM lexicon_scores)
GROUP BY term QUALIFY rank <= 500
