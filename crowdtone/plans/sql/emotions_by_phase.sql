-- The eight emotions' tokens in each phase.
-- uses: posts_in_phases score_emotions
WITH sums AS (
    SELECT phase_id, match_id, topic, phase_order, phases.phase, count(post_id) AS n_posts,
        coalesce(sum(COLUMNS('^(anger|anticipation|disgust|fear|joy|sadness|surprise|trust)$')), 0)::BIGINT
    FROM phases LEFT JOIN posts_in_phases USING (phase_id) LEFT JOIN score_emotions USING (post_id)
    GROUP BY phase_id, match_id, topic, phase_order, phases.phase
), listed AS (
    SELECT *, [anger, anticipation, disgust, fear, joy, sadness, surprise, trust] AS counts,
        ['anger', 'anticipation', 'disgust', 'fear', 'joy', 'sadness', 'surprise', 'trust'] AS names
    FROM sums
)
SELECT * EXCLUDE (counts, names),
    CASE WHEN list_max(counts) > 0 THEN names[list_position(counts, list_max(counts))] END AS dominant
FROM listed
