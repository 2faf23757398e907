-- Every feed line, classed and typed.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line ELSE 'null' END::JSON AS j FROM feed_lines
), typed AS (
    SELECT line_id, received_at, raw_line, json_type(j, '$.limit') = 'OBJECT' AS is_limit,
        CASE WHEN json_type(j, '$.delete.id') LIKE '%BIGINT'
            THEN try_cast(j ->> '$.delete.id' AS BIGINT) END AS deleted_id,
        CASE WHEN json_type(j, '$.id') LIKE '%BIGINT' THEN try_cast(j ->> '$.id' AS BIGINT) END AS post_id,
        CASE WHEN json_type(j, '$.user.id') LIKE '%BIGINT' THEN try_cast(j ->> '$.user.id' AS BIGINT) END AS user_id,
        CASE WHEN json_type(j, '$.reply_to_id') LIKE '%BIGINT'
            THEN try_cast(j ->> '$.reply_to_id' AS BIGINT) END AS reply_to_id,
        CASE WHEN json_type(j, '$.retweet_of_id') LIKE '%BIGINT'
            THEN try_cast(j ->> '$.retweet_of_id' AS BIGINT) END AS retweet_of_id,
        try_strptime(j ->> '$.created_at', '%Y-%m-%dT%H:%M:%SZ') AS instant,
        CASE WHEN strftime(instant, '%Y-%m-%dT%H:%M:%SZ') = (j ->> '$.created_at')
            THEN instant AT TIME ZONE 'UTC' END AS ts,
        CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN j ->> '$.lang' END AS lang,
        CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j ->> '$.text' END AS text,
        CASE WHEN json_type(j, '$.geo.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (j ->> '$.geo.lat')::DOUBLE END AS lat,
        CASE WHEN json_type(j, '$.geo.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (j ->> '$.geo.lon')::DOUBLE END AS lon
    FROM messages
), classed AS (
    SELECT *, CASE
        WHEN regexp_full_match(raw_line, '[[:space:]]*') THEN 'blank'
        WHEN deleted_id IS NOT NULL THEN 'delete'
        WHEN is_limit THEN 'limit'
        WHEN post_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL THEN 'post'
        ELSE 'malformed' END AS kind
    FROM typed
)
SELECT line_id, received_at, kind, post_id, ts, user_id, lang, text, lat, lon, reply_to_id, retweet_of_id
FROM classed WHERE kind = 'post'
UNION ALL BY NAME
SELECT line_id, received_at, kind, deleted_id AS post_id FROM classed WHERE kind <> 'post'
