-- One exact signed score per lexicon and term.
-- uses: parsed_lines
SELECT lexicon, term,
    sum(CASE WHEN score > 0 AND emotion IN ('anger', 'disgust', 'fear', 'negative', 'sadness') THEN -score
        ELSE score END) AS score
FROM parsed_lines WHERE status = 'entry' AND lexicon IN ('emotion', 'hashtag') GROUP BY ALL
UNION ALL
SELECT lexicon, term, score
FROM parsed_lines WHERE status = 'entry' AND lexicon IN ('phrase', 'affect')
QUALIFY line_no = max(line_no) OVER (PARTITION BY lexicon, term)
