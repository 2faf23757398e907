-- What each of the two receivers caught, by day of writing.
-- uses: first_deliveries ingest_feed
WITH fed AS (
    SELECT * FROM ingest_feed WHERE kind = 'post'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, line_id) = 1
)
SELECT (coalesce(m.ts, s.ts) AT TIME ZONE 'UTC')::DATE AS day,
    count(*) FILTER (s.post_id IS NULL) AS n_main_only,
    count(*) FILTER (m.post_id IS NULL) AS n_second_only,
    count(*) FILTER (m.post_id = s.post_id) AS n_both,
    count(*) FILTER (s.received_at < m.received_at) AS n_second_sooner,
    count(*) FILTER (m.post_id = s.post_id AND m.text IS DISTINCT FROM s.text) AS n_other_text
FROM first_deliveries AS m FULL JOIN fed AS s ON m.post_id = s.post_id GROUP BY day
