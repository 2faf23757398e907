-- Each topic's mood by the club that its authors support.
-- uses: rated_by_topic
WITH supporters AS (
    SELECT user_id, topic AS club FROM rated_by_topic WHERE topic IN (SELECT topic FROM phases) GROUP BY user_id, topic
    QUALIFY count_if(ratings > 0) >= 2 AND sum(ratings) > 0
        AND 2 * count_if(ratings > 0) > sum(count_if(ratings > 0)) OVER (PARTITION BY user_id)
)
SELECT topic,
    CASE WHEN club IS NULL THEN 'unattached' WHEN club = topic THEN 'supporters'
        ELSE 'other supporters' END AS audience,
    count(DISTINCT user_id) AS n_authors,
    count(*) FILTER (ratings > 0) AS positive, count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral, avg(ratings) AS mean_rating
FROM rated_by_topic LEFT JOIN supporters USING (user_id) GROUP BY topic, audience
