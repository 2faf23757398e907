-- Authors' moods across neighbouring phases.
-- uses: posts_in_phases
WITH steps AS (
    SELECT phase_id, lead(phase_id) OVER (PARTITION BY match_id, topic ORDER BY phase_order, phase_id) AS next_id
    FROM phases
), moods AS (
    SELECT phase_id, phase, user_id, ['negative', 'neutral', 'positive'][sign(sum(ratings)) + 2] AS mood
    FROM posts_in_phases GROUP BY phase_id, phase, user_id
)
SELECT a.phase AS from_phase, b.phase AS to_phase, a.mood AS from_mood, b.mood AS to_mood, count(*) AS n_transitions
FROM steps JOIN moods AS a USING (phase_id) JOIN moods AS b ON b.phase_id = next_id AND b.user_id = a.user_id
GROUP BY ALL
