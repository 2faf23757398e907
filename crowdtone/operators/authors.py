"""Per-author sentiment statistics and sessionization over time-ordered posts.

One automated account can produce a large share of all posts. To avoid sorting them in a single skewed
task, posts are pre-aggregated in consecutive slices, and only the aggregates are sorted per author.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.clock import MINUTE, elapsed_micros, period_number
from crowdtone.functions.sentiment import SENTIMENTS, sum_class_counts
from crowdtone.operators.skew import with_range_slices
from crowdtone.operators.staging import checkpoint

SESSION_GAP = 30 * MINUTE
SESSION_COLUMNS = (
    "user_id",
    "session_start",
    "session_end",
    "n_posts",
    "net",
    "first_rating",
    "last_rating",
)


def author_sentiment(rated_posts: DataFrame) -> DataFrame:
    """Compute each author's class counts, time span, polarity flips and longest run of negative posts."""
    order_cols = ["user_id", "ts", "post_id"]
    segments = with_range_slices(
        checkpoint(rated_posts.select(*order_cols, "ratings")), *order_cols
    ).selectExpr(
        "user_id",
        "slice",
        "post_id",
        "ts AS first_ts",
        "ts AS last_ts",
        "bigint(ratings > 0) AS positive",
        "bigint(ratings < 0) AS negative",
        "bigint(ratings = 0) AS neutral",
        "nullif(ratings, 0) AS first_side",
        "nullif(ratings, 0) AS last_side",
        "0L AS n_flips",
        *[
            f"bigint(ratings < 0) AS {run_col}"
            for run_col in ("opening_run", "closing_run", "longest_negative_run")
        ],
    )
    slices = _merge_segments(segments, ["user_id", "slice"], ["first_ts", "post_id"])
    authors = _merge_segments(slices, ["user_id"], ["slice"])
    return authors.select(
        "user_id", *SENTIMENTS, "first_ts", "last_ts", "n_flips", "longest_negative_run"
    )


def _merge_segments(
    segments: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Merge each group's consecutive segments of posts into one segment with the same columns.

    Each segment stores its first and last non-neutral rating and its leading and trailing negative runs,
    which is all the state needed to count flips and runs across segment boundaries.
    """
    ordered_window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    preceding_rows = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    breaks_run = F.col("positive") + F.col("neutral") > 0
    # A run's length is the cumulative count of negative posts minus that count at the last break.
    negatives_at_break = F.when(
        breaks_run, F.col("seen") + F.col("negative") - F.col("closing_run")
    )
    with_running_totals = segments.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "seen": F.coalesce(F.sum("negative").over(preceding_rows), F.lit(0)),
            "side_before": F.last("last_side", ignorenulls=True).over(preceding_rows),
        }
    ).withColumn(
        "run_before",
        F.col("seen")
        - F.coalesce(F.max(negatives_at_break).over(preceding_rows), F.lit(0)),
    )
    negatives_at_first_break = F.min(
        F.when(breaks_run, F.col("seen") + F.col("opening_run"))
    )
    return with_running_totals.groupBy(*group_cols).agg(
        *sum_class_counts(),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.expr(
            "min_by(first_side, place) FILTER (WHERE first_side IS NOT NULL) AS first_side"
        ),
        F.expr(
            "max_by(last_side, place) FILTER (WHERE last_side IS NOT NULL) AS last_side"
        ),
        F.expr("sum(n_flips) + count_if(side_before <> first_side) AS n_flips"),
        F.coalesce(negatives_at_first_break, F.sum("negative")).alias("opening_run"),
        (F.sum("negative") - F.coalesce(F.max(negatives_at_break), F.lit(0))).alias(
            "closing_run"
        ),
        F.expr(
            "max(greatest(longest_negative_run, run_before + opening_run)) AS longest_negative_run"
        ),
    )


def single_post_sessions(rated_posts: DataFrame) -> DataFrame:
    """Convert each post to a single-post session, as input for ``merge_sessions``."""
    return rated_posts.selectExpr(
        "user_id",
        "ts AS session_start",
        "ts AS session_end",
        "1L AS n_posts",
        "bigint(ratings) AS net",
        "ratings AS first_rating",
        "ratings AS last_rating",
        "post_id AS first_post_id",
        "post_id AS last_post_id",
    )


def merge_sessions(sessions: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge each author's sessions that overlap or are at most ``gap`` apart."""
    # Sessions that start in the same time bucket of length ``gap`` always merge, so pre-aggregate them.
    slices = _merge_by(sessions.withColumn("part", period_number("session_start", gap)))
    ordered_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = slices.withColumn(
        "after_pause", elapsed_micros(previous_end, "session_start") > gap
    )
    return _merge_by(
        with_gap_flag.withColumn("part", F.count_if("after_pause").over(ordered_window))
    )


def _merge_by(sessions: DataFrame) -> DataFrame:
    """Merge the sessions that have the same ``user_id`` and ``part``."""
    merged = sessions.groupBy("user_id", "part").agg(
        F.min(F.struct("session_start", "first_post_id", "first_rating")).alias(
            "opening"
        ),
        F.max(F.struct("session_end", "last_post_id", "last_rating")).alias("closing"),
        F.sum("n_posts").alias("n_posts"),
        F.sum("net").alias("net"),
    )
    return merged.select("user_id", "opening.*", "closing.*", "n_posts", "net")
