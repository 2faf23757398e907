-- Token counts per emotion.
-- uses: parsed_lines tokenize_posts accepted_posts
WITH carried AS (
    SELECT DISTINCT term, emotion FROM parsed_lines WHERE lexicon = 'emotion' AND score > 0
        AND emotion IN ('anger', 'anticipation', 'disgust', 'fear', 'joy', 'sadness', 'surprise', 'trust')
), hits AS (
    SELECT post_id, emotion, count(*) OVER (PARTITION BY post_id, emotion) AS n
    FROM tokenize_posts JOIN carried USING (term)
)
SELECT post_id,
    count(*) FILTER (emotion = 'anger') AS anger, count(*) FILTER (emotion = 'anticipation') AS anticipation,
    count(*) FILTER (emotion = 'disgust') AS disgust, count(*) FILTER (emotion = 'fear') AS fear,
    count(*) FILTER (emotion = 'joy') AS joy, count(*) FILTER (emotion = 'sadness') AS sadness,
    count(*) FILTER (emotion = 'surprise') AS surprise, count(*) FILTER (emotion = 'trust') AS trust,
    first(emotion ORDER BY n DESC, emotion) AS dominant
FROM accepted_posts LEFT JOIN hits USING (post_id) GROUP BY post_id
