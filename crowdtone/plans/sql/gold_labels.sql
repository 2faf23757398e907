-- Each post's commonest label, unless there is a tie.
-- uses: annotator_verdicts
SELECT post_id, min(sentiment) AS gold
FROM (
    SELECT post_id, sentiment FROM annotator_verdicts GROUP BY post_id, sentiment
    QUALIFY rank() OVER (PARTITION BY post_id ORDER BY count(*) DESC) = 1
)
GROUP BY post_id HAVING count(*) = 1
