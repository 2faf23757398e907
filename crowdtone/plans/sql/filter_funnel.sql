-- Each day's deliveries through the main job's filters.
-- uses: tracked_deliveries
WITH received AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, lang,
        list_has_all(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), ['crystal', 'palace']) AS on_topic
    FROM posts
), early AS (
    SELECT day, count(*) AS n_received, count(*) FILTER (on_topic) AS n_on_topic,
        count(*) FILTER (on_topic AND lang = 'en') AS n_english
    FROM received GROUP BY day
), late AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_original,
        count(DISTINCT (batch_id, text, place)) AS n_results
    FROM tracked_deliveries GROUP BY ALL
)
SELECT early.*, coalesce(n_original, 0) AS n_original, coalesce(n_results, 0) AS n_results
FROM early LEFT JOIN late USING (day)
