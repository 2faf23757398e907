-- The mood of the posts that use each emoji.
-- uses: rated_posts
WITH parts AS (
    SELECT '(?:[\x{231A}\x{231B}\x{23E9}-\x{23FA}\x{25FD}\x{25FE}\x{2600}-\x{2767}\x{2795}-\x{2797}\x{27B0}\x{27BF}'
        || '\x{2B1B}\x{2B1C}\x{2B50}\x{2B55}\x{1F000}-\x{1F1E5}\x{1F200}-\x{1FAFF}]|[\p{S}\p{P}\x{2139}]\x{FE0F})'
        || '[\x{FE0F}\x{1F3FB}-\x{1F3FF}\x{E0020}-\x{E007F}]*' AS picture,
        '[\x{1F1E6}-\x{1F1FF}]{2}|[0-9#*]\x{FE0F}?\x{20E3}|' || picture || '(?:\x{200D}' || picture || ')*' AS pattern
)
SELECT emoji,
    count(*) FILTER (ratings > 0) AS positive, count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral,
    count(DISTINCT user_id) AS n_authors, avg(ratings) AS mean_rating, sum(ratings) / (count(*) + 3) AS score
FROM (SELECT user_id, ratings, unnest(list_distinct(regexp_extract_all(text, pattern))) AS emoji
    FROM rated_posts, parts)
GROUP BY emoji
