-- Each lexicon's accuracy for every neutral band.
-- uses: gold_labels post_sums lexicon_names
WITH scored AS (
    SELECT lexicon, band_tenths, count(gold) AS n, count(*) FILTER (gold = CASE
        WHEN total * 10 > band_tenths THEN 'positive' WHEN total * 10 < -band_tenths THEN 'negative'
            ELSE 'neutral' END) AS n_correct
    FROM (SELECT lexicon, unnest(range(31))::INT AS band_tenths FROM lexicon_names)
    LEFT JOIN (SELECT * FROM post_sums JOIN gold_labels USING (post_id)) USING (lexicon) GROUP BY lexicon, band_tenths
)
SELECT lexicon, band_tenths, n_correct, n_correct / nullif(n, 0) AS accuracy,
    row_number() OVER (PARTITION BY lexicon ORDER BY n_correct DESC, band_tenths) = 1 AS is_best
FROM scored
