-- Groups of linked hashtags, by transitive closure.
-- uses: post_hashtags rated_posts
WITH RECURSIVE sized AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM post_hashtags),
links AS MATERIALIZED (
    SELECT a.tag AS one, b.tag AS other FROM sized AS a JOIN sized AS b USING (post_id)
    GROUP BY a.tag, b.tag, a.n, b.n HAVING count(*) >= 2 AND 10 * count(*) >= a.n + b.n - count(*)
), reach AS (
    SELECT DISTINCT tag, tag AS reached FROM post_hashtags
    UNION
    SELECT tag, other FROM reach JOIN links ON one = reached
), grouped AS (SELECT tag, min(reached) AS group_tag FROM reach GROUP BY tag),
moods AS (
    SELECT group_tag, count(*) AS group_posts, avg(ratings) AS group_mean_rating
    FROM (SELECT DISTINCT group_tag, post_id FROM grouped JOIN post_hashtags USING (tag))
        JOIN rated_posts USING (post_id) GROUP BY ALL
)
SELECT tag, group_tag, count(*) OVER (PARTITION BY group_tag) AS group_size, group_posts, group_mean_rating
FROM grouped JOIN moods USING (group_tag)
