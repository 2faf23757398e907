-- What each lexicon, and their union, reaches.
-- uses: lexicon_scores lexicon_names tokenize_posts accepted_posts
WITH terms AS (SELECT lexicon, term FROM lexicon_scores UNION SELECT 'any', term FROM lexicon_scores)
SELECT lexicon, count(DISTINCT term) AS n_terms, count(DISTINCT term) FILTER (post_id IS NOT NULL) AS n_terms_used,
    count(post_id) AS n_tokens, count(DISTINCT post_id) AS n_posts,
    n_tokens / (SELECT nullif(count(*), 0) FROM tokenize_posts) AS token_share,
    n_posts / (SELECT nullif(count(*), 0) FROM accepted_posts) AS post_share
FROM (SELECT lexicon FROM lexicon_names UNION SELECT 'any')
LEFT JOIN terms USING (lexicon) LEFT JOIN tokenize_posts USING (term)
GROUP BY lexicon
