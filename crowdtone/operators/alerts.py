"""Windowed counts per topic, and detection of negative sentiment alerts and volume bursts.

The input has one row per rated post and ``topic``. Runs are detected on per-window aggregates,
so the number of rows a task sorts depends on the time range rather than on post volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.clock import MINUTE, period_number, period_start, add_micros
from crowdtone.functions.sentiment import SENTIMENTS, class_counts
from crowdtone.operators.staging import checkpoint_with_metrics

SLIDING_LENGTH = 5 * MINUTE
SLIDING_STEP = MINUTE

ALERT_WINDOW = 10 * MINUTE
ALERT_MIN_POSTS = 3
ALERT_NEGATIVE_PERCENT = 60

BURST_WINDOW = 5 * MINUTE
BURST_BASELINE_WINDOWS = 12


def sliding_window_counts(by_topic: DataFrame) -> DataFrame:
    """Count posts in each sentiment class per topic and sliding event-time window."""
    window = F.window(
        "ts", f"{SLIDING_LENGTH} microseconds", f"{SLIDING_STEP} microseconds"
    )
    counts = by_topic.groupBy("topic", window).agg(*class_counts())
    return counts.selectExpr(
        "topic", "window.start AS window_start", "window.end AS window_end", *SENTIMENTS
    )


def alert_window_counts(by_topic: DataFrame) -> DataFrame:
    """Count total and negative posts per topic and alert window."""
    return by_topic.groupBy(
        "topic", period_start("ts", ALERT_WINDOW).alias("window_start")
    ).agg(
        F.count("*").alias("n_posts"),
        F.count_if(F.col("ratings") < 0).alias("n_negative"),
    )


def detect_negative_alerts(windows: DataFrame) -> DataFrame:
    """Return one row per topic and run of consecutive, mostly negative windows from ``alert_window_counts``."""
    is_mostly_negative = (
        F.col("n_negative") * 100 >= F.col("n_posts") * ALERT_NEGATIVE_PERCENT
    )
    negative_windows = windows.filter(
        (F.col("n_posts") >= ALERT_MIN_POSTS) & is_mostly_negative
    )
    return _merge_adjacent_windows(
        negative_windows,
        ALERT_WINDOW,
        "alert",
        n_posts=F.sum("n_posts"),
        n_negative=F.sum("n_negative"),
    )


def detect_volume_bursts(
    by_topic: DataFrame, factor: int = 3, min_posts: int = 3
) -> DataFrame:
    """Return one row per topic and run of consecutive windows with at least ``factor`` times the baseline volume.

    The baseline is the mean post count over the preceding hour, using only fully observed windows: those after
    the window containing the first post on any topic. A window with no baseline windows is never a burst.
    """
    window_index = period_number("window_start", BURST_WINDOW)
    counts = by_topic.groupBy(
        "topic", period_start("ts", BURST_WINDOW).alias("window_start")
    ).agg(F.count("*").alias("n_posts"), F.sum("ratings").alias("net"))
    windows, metrics = checkpoint_with_metrics(
        counts, first_whole=F.coalesce(F.min(window_index) + 1, F.lit(0))
    )
    preceding_hour = (
        Window.partitionBy("topic")
        .orderBy(window_index)
        .rangeBetween(-BURST_BASELINE_WINDOWS, -1)
    )
    baseline_total = F.coalesce(
        F.sum(F.when(window_index >= metrics["first_whole"], F.col("n_posts"))).over(
            preceding_hour
        ),
        F.lit(0),
    )
    n_observed = F.least(
        window_index - metrics["first_whole"], F.lit(BURST_BASELINE_WINDOWS)
    )
    meets_thresholds = (F.col("n_posts") >= min_posts) & (
        F.col("n_posts") * n_observed >= factor * F.col("before")
    )
    burst_windows = windows.withColumn("before", baseline_total).filter(
        (n_observed > 0) & meets_thresholds
    )
    return _merge_adjacent_windows(
        burst_windows,
        BURST_WINDOW,
        "burst",
        n_posts=F.sum("n_posts"),
        peak_posts=F.max("n_posts"),
        mean_rating=F.sum("net") / F.sum("n_posts"),
    )


def _merge_adjacent_windows(
    windows: DataFrame, window_length: int, prefix: str, **aggregates: Column
) -> DataFrame:
    """Merge each topic's adjacent windows into rows with ``<prefix>_start``, ``<prefix>_end`` and ``aggregates``."""
    # Gaps and islands: the window index minus the row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("topic").orderBy("window_start")
    )
    return (
        windows.withColumn(
            "run", period_number("window_start", window_length) - row_number
        )
        .groupBy("topic", "run")
        .agg(
            F.min("window_start").alias(f"{prefix}_start"),
            add_micros(F.max("window_start"), window_length).alias(f"{prefix}_end"),
            *[expr.alias(column) for column, expr in aggregates.items()],
        )
        .drop("run")
    )
