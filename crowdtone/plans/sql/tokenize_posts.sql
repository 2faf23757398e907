-- The token table.
-- uses: drop_noise_tokens stop_words
SELECT * FROM drop_noise_tokens WHERE term NOT IN (SELECT word FROM stop_words)
