-- Posts by minute from a goal.
-- uses: rated_by_topic
WITH pairs AS (
    SELECT phase, floor((epoch_us(ts) - epoch_us(start_ts)) / 60000000) AS minute_offset, ratings
    FROM rated_by_topic JOIN phases USING (topic)
), cells AS (
    SELECT phase, unnest(range(-15, 30))::INT AS minute_offset
    FROM (SELECT unnest(['goal scored', 'goal conceded']) AS phase)
)
SELECT cells.*,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral,
    avg(ratings) AS mean_rating
FROM cells LEFT JOIN pairs USING (phase, minute_offset) GROUP BY ALL
