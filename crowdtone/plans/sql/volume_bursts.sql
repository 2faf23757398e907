-- Runs of five-minute windows with three times the mean posts of the whole, observed windows in the hour before.
-- uses: rated_by_topic
WITH windows AS (
    SELECT topic, floor(epoch(ts) / 300)::BIGINT AS number, count(*) AS n, sum(ratings) AS net
    FROM rated_by_topic GROUP BY ALL
), busy AS (
    SELECT *, number - row_number() OVER (PARTITION BY topic ORDER BY number) AS run
    FROM windows AS w, (SELECT min(number) + 1 AS first_whole FROM windows)
    WHERE n >= 3 AND number > first_whole AND n * least(12, number - first_whole) >= 3 * (
        SELECT coalesce(sum(n), 0) FROM windows
        WHERE topic = w.topic AND number BETWEEN greatest(w.number - 12, first_whole) AND w.number - 1)
)
SELECT topic, to_timestamp(min(number) * 300) AS burst_start, to_timestamp((max(number) + 1) * 300) AS burst_end,
    sum(n)::BIGINT AS n_posts, max(n) AS peak_posts, sum(net) / sum(n) AS mean_rating
FROM busy GROUP BY topic, run
