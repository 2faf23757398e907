-- Runs of mostly negative windows.
-- uses: rated_by_topic
WITH bad AS (
    SELECT topic, time_bucket(INTERVAL 10 MINUTES, ts) AS start, count(*) AS n, count(*) FILTER (ratings < 0) AS against
    FROM rated_by_topic WHERE received_at <= ts + INTERVAL 10 MINUTES GROUP BY ALL
    HAVING n >= 3 AND 5 * against >= 3 * n
), marked AS (
    SELECT *, start > lag(start) OVER (PARTITION BY topic ORDER BY start) + INTERVAL 10 MINUTES AS opens FROM bad
)
SELECT topic, min(start) AS alert_start, max(start) + INTERVAL 10 MINUTES AS alert_end, sum(n)::BIGINT AS n_posts,
    sum(against)::BIGINT AS n_negative
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY topic ORDER BY start) AS alert FROM marked)
GROUP BY topic, alert
