-- Agreement between each pair of lexicons.
-- uses: post_sums lexicon_names
WITH pairs AS (
    SELECT a.lexicon AS lexicon_a, b.lexicon AS lexicon_b, a.total::DOUBLE AS x, b.total::DOUBLE AS y
    FROM post_sums AS a JOIN post_sums AS b USING (post_id)
), measured AS (
    SELECT lexicon_a, lexicon_b, count(x) AS n, count(*) FILTER (sign(x) = sign(y)) AS n_agree,
        avg((x > 0)::INT) * avg((y > 0)::INT) + avg((x < 0)::INT) * avg((y < 0)::INT)
            + avg((x = 0)::INT) * avg((y = 0)::INT) AS chance,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT * FROM lexicon_names AS a(lexicon_a) JOIN lexicon_names AS b(lexicon_b) ON lexicon_a < lexicon_b)
    LEFT JOIN pairs USING (lexicon_a, lexicon_b) GROUP BY ALL
)
SELECT lexicon_a, lexicon_b, n_agree, (n_agree / nullif(n, 0) - chance) / nullif(1 - chance, 0) AS kappa, correlation
FROM measured
