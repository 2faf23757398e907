-- The tracked posts by class under each lexicon.
-- uses: post_sums accepted_posts lexicon_names
WITH tracked AS (
    SELECT lexicon, total AS ratings FROM post_sums JOIN accepted_posts USING (post_id)
    WHERE list_has_all(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), ['crystal', 'palace'])
)
SELECT lexicon,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral
FROM lexicon_names LEFT JOIN tracked USING (lexicon) GROUP BY ALL
