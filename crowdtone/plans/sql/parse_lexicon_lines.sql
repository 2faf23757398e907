-- Every word-list line with its status.
-- uses: parsed_lines
SELECT * REPLACE (score::DOUBLE AS score) FROM parsed_lines
