-- The stop list.
SELECT DISTINCT unnest(string_split(raw_line, ',')) AS word FROM stopword_lines
