-- The history table.
-- uses: entry_versions
SELECT * REPLACE (score::DOUBLE AS score) FROM entry_versions
