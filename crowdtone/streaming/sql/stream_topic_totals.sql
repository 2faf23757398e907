-- Totals for every topic.
-- uses: rated_by_topic
SELECT topic,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral,
    max(ts) AS last_ts
FROM (SELECT DISTINCT topic FROM topics) LEFT JOIN rated_by_topic USING (topic) GROUP BY topic
