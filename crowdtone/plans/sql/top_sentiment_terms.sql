-- The terms that add most to each side.
-- uses: tokenize_posts lexicon_scores track_keywords
WITH totals AS (
    SELECT topic, lexicon, term, count(*) AS n_tokens, sum(score) AS total
    FROM tokenize_posts JOIN lexicon_scores USING (term) JOIN track_keywords USING (post_id) GROUP BY ALL
)
SELECT topic, lexicon, if(total > 0, 'positive', 'negative') AS side,
    (row_number() OVER (PARTITION BY topic, lexicon, total > 0 ORDER BY abs(total) DESC, term))::INT AS rank,
    term, n_tokens, total::DOUBLE AS contribution
FROM totals WHERE total <> 0 QUALIFY rank <= 10
