-- Five-minute windows that start every minute.
-- uses: rated_by_topic
SELECT topic, window_start, window_start + INTERVAL 5 MINUTES AS window_end,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral,
    avg(ratings) AS mean_rating
FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) - to_minutes(unnest(range(5))) AS window_start FROM rated_by_topic)
WHERE received_at <= ts + INTERVAL 10 MINUTES GROUP BY topic, window_start
