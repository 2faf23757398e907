-- The rated posts with each phase that they are in.
-- uses: rated_by_topic
SELECT phase_id, phase, post_id, user_id, ratings
FROM rated_by_topic JOIN phases USING (topic) WHERE start_ts <= ts AND ts < end_ts
