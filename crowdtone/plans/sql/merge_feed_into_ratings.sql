-- The rated posts after the feed's versions and deletions.
-- uses: ingest_feed rated_posts lexicon_scores stop_words
WITH versions AS (
    SELECT * FROM ingest_feed WHERE kind = 'post'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, line_id DESC) = 1
), tokens AS (
    SELECT * FROM (SELECT post_id, unnest(string_split(lower(text), ' ')) AS term FROM versions)
    WHERE NOT regexp_matches(term, '^(t\.|http|@|#)') AND term NOT IN (SELECT word FROM stop_words)
), sums AS (
    SELECT post_id,
        coalesce(sum(score) FILTER (lexicon = 'emotion'), 0) AS s1,
        coalesce(sum(score) FILTER (lexicon = 'hashtag'), 0) AS s2,
        coalesce(sum(score) FILTER (lexicon = 'phrase'), 0) AS s3,
        coalesce(sum(score) FILTER (lexicon = 'affect'), 0) AS s4
    FROM tokens JOIN lexicon_scores USING (term) GROUP BY post_id
), merged AS (
    SELECT post_id, ts, user_id, ratings, 'kept' AS origin FROM rated_posts ANTI JOIN versions USING (post_id)
    UNION ALL
    SELECT post_id, ts, user_id,
        coalesce(sign(len(list_filter([s1, s2, s3, s4], lambda s: s > 0)) - if(s2 < 0, 2, 0))::DOUBLE, 0),
        if(post_id IN (SELECT post_id FROM rated_posts), 'updated', 'inserted')
    FROM versions LEFT JOIN sums USING (post_id) WHERE lang = 'en' AND text NOT LIKE 'RT%'
)
SELECT * FROM merged WHERE post_id NOT IN (SELECT post_id FROM ingest_feed WHERE kind = 'delete')
