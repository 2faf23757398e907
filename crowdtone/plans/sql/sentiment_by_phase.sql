-- Posts by class in every phase.
-- uses: posts_in_phases
SELECT phase_id, match_id, topic, phase_order, phases.phase,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral
FROM phases LEFT JOIN posts_in_phases USING (phase_id) GROUP BY ALL
