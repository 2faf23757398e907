-- The non-empty pieces of accepted posts. pos counts empty pieces too, and nth doesn't.
-- uses: accepted_posts
SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY pos) AS nth
FROM (
    SELECT post_id, (generate_subscripts(parts, 1) - 1)::INT AS pos, unnest(parts) AS term
    FROM (SELECT post_id, string_split(lower(text), ' ') AS parts FROM accepted_posts)
)
WHERE term <> ''
