-- Every delivery's coordinates as text.
SELECT DISTINCT post_id, received_at, coalesce(labels[1] || ' ' || labels[2], 'NONE') AS place
FROM (
    SELECT *, list_transform([lat, lon], lambda x: CASE
        WHEN isnan(x) THEN 'NaN'
        WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
        WHEN x = 0 OR (abs(x) >= 0.001 AND abs(x) < 1e7) THEN x::VARCHAR
        ELSE regexp_replace(
            list_filter([printf('%.' || digits || 'E', x) FOR digits IN range(1, 17)], lambda s: s::DOUBLE = x)[1],
            'E\+?(-?)0*', 'E\1')
        END) AS labels
    FROM posts
)
