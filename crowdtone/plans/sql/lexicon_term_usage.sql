-- How often each entry fires.
-- uses: lexicon_scores tokenize_posts stop_words
SELECT lexicon, term,
    CASE WHEN contains(term, ' ') THEN 'space' WHEN lower(term) <> term THEN 'case'
        WHEN regexp_matches(term, '^(t\.|http|@|#)') THEN 'prefix' WHEN word IS NOT NULL THEN 'stopword'
            ELSE 'none' END AS obstacle,
    count(post_id) AS n_tokens, count(DISTINCT post_id) AS n_posts,
    coalesce(sum(score) FILTER (post_id IS NOT NULL), 0)::DOUBLE AS contribution
FROM lexicon_scores LEFT JOIN stop_words ON word = term LEFT JOIN tokenize_posts USING (term)
GROUP BY ALL
