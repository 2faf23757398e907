-- The five strongest texts per topic, day and side.
-- uses: rated_by_topic
WITH texts AS (
    SELECT *, s1 + s2 + s3 + s4 AS exact FROM rated_by_topic WHERE ratings <> 0
    QUALIFY post_id = min(post_id) OVER (PARTITION BY topic, day, sentiment, text)
)
SELECT topic, day, sentiment,
    (row_number() OVER (PARTITION BY topic, day, sentiment
        ORDER BY if(ratings > 0, -exact, exact), post_id))::INT AS rank,
    post_id, exact::DOUBLE AS total, text
FROM texts QUALIFY rank <= 5
