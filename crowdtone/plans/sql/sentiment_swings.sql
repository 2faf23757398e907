-- Each topic's ten greatest swings.
-- uses: rated_by_topic
WITH windows AS (
    SELECT topic, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start, sum(ratings)::BIGINT AS own FROM rated_by_topic
    GROUP BY ALL
), swings AS (
    SELECT topic, window_start, coalesce(own, 0) AS net, coalesce(earlier, 0) AS previous_net,
        net - previous_net AS swing
    FROM windows FULL JOIN (SELECT topic, window_start + INTERVAL 10 MINUTES AS window_start, own AS earlier
        FROM windows)
    USING (topic, window_start)
)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY abs(swing) DESC, window_start))::INT AS rank,
    * EXCLUDE (topic)
FROM swings WHERE swing <> 0 QUALIFY rank <= 10
