-- The posts that get a rating.
-- uses: first_deliveries
SELECT * FROM first_deliveries WHERE lang = 'en' AND NOT starts_with(text, 'RT')
