-- The terms that are likelier under one emotion's hashtag than under the others.
-- uses: post_hashtags tokenize_posts
WITH labelled AS (
    SELECT post_id, substr(min(tag), 2) AS emotion FROM post_hashtags
    WHERE tag IN ('#anger', '#anticipation', '#disgust', '#fear', '#joy', '#sadness', '#surprise', '#trust')
    GROUP BY post_id HAVING count(*) = 1
), sizes AS (
    SELECT emotion, count(*) AS n, sum(count(*)) OVER () - count(*) AS m FROM labelled GROUP BY emotion
), uses AS (
    SELECT emotion, term, count(DISTINCT post_id) AS a, sum(a) OVER (PARTITION BY term) - a AS b
    FROM labelled JOIN tokenize_posts USING (post_id) GROUP BY emotion, term
)
SELECT emotion, term, log2(((a + 0.5) / (n + 1)) / ((b + 0.5) / (m + 1))) AS score, a AS n_posts
FROM uses JOIN sizes USING (emotion) WHERE a + b >= 5 AND (2 * a + 1) * (m + 1) > (2 * b + 1) * (n + 1)
