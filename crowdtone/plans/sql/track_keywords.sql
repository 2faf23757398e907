-- Every post with every topic that it is on.
-- uses: phrase_matches
SELECT post_id, topic, count(*) AS n_phrases FROM phrase_matches GROUP BY ALL
