-- Every post with every tracked phrase that it matches.
-- uses: first_deliveries
SELECT post_id, topic, wanted
FROM (SELECT post_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS held FROM first_deliveries)
JOIN (SELECT topic, regexp_extract_all(lower(phrase), '[\p{L}\p{N}_]+') AS wanted FROM topics)
    ON len(wanted) > 0 AND list_has_all(held, wanted)
