-- The vote without each lexicon in turn.
-- uses: post_sums lexicon_names
WITH votes AS (
    SELECT left_out, post_id, ratings AS whole, count(*) FILTER (total > 0) AS ayes,
        if(bool_or(lexicon = 'hashtag' AND total < 0), count(*) FILTER (total <= 0), 0) AS noes
    FROM post_sums JOIN lexicon_names AS names(left_out) ON lexicon <> left_out GROUP BY left_out, post_id, ratings
)
SELECT left_out,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral,
    count(*) FILTER (ratings <> whole) AS n_changed
FROM lexicon_names AS names(left_out) LEFT JOIN (SELECT *, sign(ayes - noes) AS ratings FROM votes) USING (left_out)
GROUP BY ALL
