-- The feed's result log by class.
-- uses: ingest_feed lexicon_scores stop_words sentiment_classes
WITH logged AS (
    SELECT DISTINCT floor(epoch_us(received_at) / 10000000)::BIGINT AS batch_id, text,
        coalesce(lat || ' ' || lon, 'NONE') AS place
    FROM ingest_feed
    WHERE lang = 'en' AND text NOT LIKE 'RT%'
        AND list_has_all(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), ['crystal', 'palace'])
), tokens AS (
    SELECT * FROM (SELECT text, unnest(string_split(lower(text), ' ')) AS term FROM (SELECT DISTINCT text FROM logged))
    WHERE NOT regexp_matches(term, '^(t\.|http|@|#)') AND term NOT IN (SELECT word FROM stop_words)
), sums AS (
    SELECT text,
        coalesce(sum(score) FILTER (lexicon = 'emotion'), 0) AS s1,
        coalesce(sum(score) FILTER (lexicon = 'hashtag'), 0) AS s2,
        coalesce(sum(score) FILTER (lexicon = 'phrase'), 0) AS s3,
        coalesce(sum(score) FILTER (lexicon = 'affect'), 0) AS s4
    FROM tokens JOIN lexicon_scores USING (term) GROUP BY text
), rated AS (
    SELECT coalesce(sign(len(list_filter([s1, s2, s3, s4], lambda s: s > 0)) - if(s2 < 0, 2, 0))::DOUBLE, 0) AS ratings
    FROM logged LEFT JOIN sums USING (text)
)
SELECT sentiment, n_posts, (2000 * n_posts + sum(n_posts) OVER ()) // nullif(2 * sum(n_posts) OVER (), 0) / 10 AS pct
FROM (SELECT sentiment, count(ratings) AS n_posts FROM sentiment_classes LEFT JOIN rated ON side = ratings GROUP BY ALL)
