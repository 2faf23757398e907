"""Parse a receiver's raw JSON lines, given as ``(line_id, received_at, raw_line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.operators.shaping import top_k_per_group
from crowdtone.sources.schemas import POST_COLUMNS

# The declared schema of a post message: each column's JSON path and type.
POST_FIELDS = {
    "post_id": ("id", "bigint"),
    "ts": ("created_at", "timestamp"),
    "user_id": ("user.id", "bigint"),
    "lang": ("lang", "string"),
    "text": ("text", "string"),
    "lat": ("geo.lat", "double"),
    "lon": ("geo.lon", "double"),
    "reply_to_id": ("reply_to_id", "bigint"),
    "retweet_of_id": ("retweet_of_id", "bigint"),
}

# JSON value types accepted for each SQL type. Stricter than from_json, which coerces any value to a string.
_JSON_TYPES = {
    "bigint": "'BIGINT'",
    "double": "'BIGINT', 'DECIMAL%', 'DOUBLE'",
    "string": "'STRING'",
    "timestamp": "'STRING'",
}
_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)

# Spark's JSON parsers ignore trailing content after the first value. To detect it, wrap each line in an array
# with its hash as a sentinel. The hash is the second element only if the line is exactly one JSON value.
_WRAPPED_JSON_SQL = (
    "try_parse_json(concat('[', raw_line, ',', xxhash64(raw_line), ']'))"
)
_MESSAGE_SQL = (
    "IF(try_variant_get(wrapped, '$[1]', 'bigint') = xxhash64(raw_line), wrapped, NULL)"
)
_MESSAGE_KIND_SQL = r"""
    CASE WHEN raw_line RLIKE r'^\s*\z' THEN 'blank'
         WHEN deleted_id IS NOT NULL THEN 'delete'
         WHEN schema_of_variant(variant_get(message, '$[0].limit')) LIKE 'OBJECT%' THEN 'limit'
         WHEN post_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL THEN 'post'
         ELSE 'malformed'
    END"""


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse each line, adding its ``kind`` (blank, delete, limit, post or malformed) and the post columns.

    For posts, missing or wrongly typed fields are null. For deletions, only ``post_id`` is populated.
    Spark's JSON parser limits numbers to 1,000 digits and nesting to 1,000 levels. A line that exceeds
    either limit is classified as malformed, even if the offending value is in an unused field.
    """
    fields = {**POST_FIELDS, "deleted_id": ("delete.id", "bigint")}
    fields_sql = ", ".join(
        f"{_typed_field_sql(path, dtype)} AS {name}"
        for name, (path, dtype) in fields.items()
    )
    # The generators ensure Spark parses each line only once, regardless of downstream filters.
    return (
        lines.selectExpr("*", f"{_WRAPPED_JSON_SQL} AS wrapped")
        .selectExpr(*lines.columns, f"explode_outer(array({_MESSAGE_SQL})) AS message")
        .selectExpr("*", f"inline_outer(array(struct({fields_sql})))")
        .selectExpr("*", f"{_MESSAGE_KIND_SQL} AS kind")
        .selectExpr(
            *lines.columns,
            "kind",
            "CASE kind WHEN 'post' THEN post_id WHEN 'delete' THEN deleted_id END AS post_id",
            *[
                f"IF(kind = 'post', {name}, NULL) AS {name}"
                for name in POST_FIELDS
                if name != "post_id"
            ],
        )
    )


def feed_posts(parsed: DataFrame) -> DataFrame:
    """Return the post lines as deliveries, with their ``line_id``."""
    return parsed.filter("kind = 'post'").select("line_id", *POST_COLUMNS)


def feed_deletions(parsed: DataFrame) -> DataFrame:
    """Return the delete messages as ``(line_id, received_at, post_id)``."""
    return parsed.filter("kind = 'delete'").select("line_id", "received_at", "post_id")


def extract_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines in their raw form."""
    return parsed.filter("kind = 'malformed'").select(
        "line_id", "received_at", "raw_line"
    )


def extract_messages(parsed: DataFrame) -> DataFrame:
    """Return both post and delete messages, distinguished by ``kind``."""
    return parsed.filter(F.col("kind").isin("post", "delete")).select(
        "kind", "line_id", *POST_COLUMNS
    )


def resolve_final_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by post, keeping a deletion if there is one and the latest version otherwise."""
    order_by = [F.col("kind") != "delete", F.desc("received_at"), F.desc("line_id")]
    return top_k_per_group(messages, ["post_id"], order_by, 1).drop("rank")


def _typed_field_sql(path: str, dtype: str) -> str:
    """Build SQL that extracts the message field at ``path`` as ``dtype``, or null if it is missing or wrongly typed."""
    field = f"message, '$[0].{path}'"
    value = f"try_variant_get({field}, '{dtype}')"
    if dtype == "timestamp":
        value = f"try_cast(regexp_extract(try_variant_get({field}, 'string'), r'{_TIMESTAMP_PATTERN}', 0) AS timestamp)"
    return f"IF(schema_of_variant(variant_get({field})) LIKE ANY ({_JSON_TYPES[dtype]}), {value}, NULL)"
