-- Every word-list line with its status and exact score.
WITH fields AS (
    SELECT 'emotion' AS lexicon, line_no, NOT contains(raw_line, '1') AS skipped, f[1] AS term, f[2] AS emotion,
        f[3] AS number
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM emotion_lines)
    UNION ALL
    SELECT 'hashtag', line_no, false, f[2], f[1], f[3]
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM hashtag_lines)
    UNION ALL
    SELECT 'phrase', line_no, false, replace(f[1], '#', ''), NULL, f[2]
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM phrase_lines)
    UNION ALL
    SELECT 'affect', line_no, contains(raw_line, 'weight'), f[1], NULL, f[4]
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM affect_lines)
), checked AS (
    SELECT *, CASE
        WHEN skipped THEN 'skipped'
        WHEN term <> '' AND regexp_full_match(number, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND abs(try_cast(trim(number) AS DECIMAL(38, 30))) < 1000000 THEN 'entry'
        ELSE 'malformed' END AS status
    FROM fields
)
SELECT lexicon, line_no, status,
    CASE WHEN status = 'entry' THEN term END AS term,
    CASE WHEN status = 'entry' THEN emotion END AS emotion,
    CASE WHEN status = 'entry' THEN try_cast(trim(number) AS DECIMAL(30, 18)) END AS score
FROM checked
