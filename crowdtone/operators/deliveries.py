"""Receiver metrics: delivery volume, latency and filter outcomes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.clock import (
    HOUR,
    LATENESS_THRESHOLD,
    MILLISECOND,
    arrival_batch_id,
    elapsed_micros,
    floor_div,
    period_start,
    utc_date,
)
from crowdtone.functions.place import place_label
from crowdtone.functions.text import text_digest
from crowdtone.operators.posts import (
    LANGUAGE,
    TRACKED_PHRASES,
    in_language,
    is_original,
    is_tracked,
)
from crowdtone.operators.shaping import top_k_per_group

_VALUES_PER_BIN = 4096


def build_filter_funnel(
    deliveries: DataFrame,
    phrases: Sequence[str] = TRACKED_PHRASES,
    language: str = LANGUAGE,
) -> DataFrame:
    """Count the rows remaining after each successive filter of the main job, per arrival day."""
    stage_if_tracked = F.when(
        in_language(language), F.when(is_original(), 3).otherwise(2)
    ).otherwise(1)
    funnel_stage = F.when(is_tracked(phrases), stage_if_tracked)
    result_key = {
        "batch_id": arrival_batch_id(),
        "digest": text_digest("text"),
        "place": place_label(F.col("lat"), F.col("lon")),
    }
    # Rows that fail a filter get null keys, so partial aggregation combines them before the shuffle.
    stage_counts = (
        deliveries.withColumn("passed", funnel_stage)
        .groupBy(
            utc_date("received_at").alias("day"),
            "passed",
            *[
                F.when(F.col("passed") == 3, expr).alias(name)
                for name, expr in result_key.items()
            ],
        )
        .count()
    )
    return stage_counts.groupBy("day").agg(
        F.sum("count").alias("n_received"),
        F.expr("sum(IF(passed >= 1, count, 0)) AS n_on_topic"),
        F.expr("sum(IF(passed >= 2, count, 0)) AS n_english"),
        F.expr("sum(IF(passed = 3, count, 0)) AS n_original"),
        F.expr("count_if(passed = 3) AS n_results"),
    )


def build_feed_delay_report(deliveries: DataFrame) -> DataFrame:
    """Report deliveries, new posts, late and early rows, and exact delay percentiles per arrival hour."""
    delays = deliveries.select(
        period_start("received_at", HOUR).alias("hour_start"),
        floor_div(elapsed_micros("ts", "received_at"), MILLISECOND).alias("delay_ms"),
    )
    totals = delays.groupBy("hour_start").agg(
        F.count("*").alias("n_deliveries"),
        F.count_if(F.col("delay_ms") > LATENESS_THRESHOLD // MILLISECOND).alias(
            "n_late"
        ),
        F.count_if(F.col("delay_ms") < 0).alias("n_early"),
        F.max("delay_ms").alias("max_ms"),
    )
    new_posts = (
        deliveries.groupBy("post_id")
        .agg(period_start(F.min("received_at"), HOUR).alias("hour_start"))
        .groupBy("hour_start")
        .agg(F.count("*").alias("n_new_posts"))
    )
    percentiles = compute_exact_percentiles(
        delays, "hour_start", "delay_ms", {"median_ms": 50, "p99_ms": 99}
    )
    return (
        totals.join(percentiles, "hour_start")
        .join(new_posts, "hour_start", "left")
        .fillna(0, ["n_new_posts"])
        .select(
            "hour_start",
            "n_deliveries",
            "n_new_posts",
            "n_late",
            "n_early",
            "median_ms",
            "p99_ms",
            "max_ms",
        )
    )


def compare_receivers(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Compare two receivers' post coverage, arrival times and text, per post creation day.

    Only each receiver's first delivery of a post is used. ``secondary`` must also have a ``line_id`` to break ties.
    """

    def get_first_deliveries(
        deliveries: DataFrame, name: str, *order_by: str
    ) -> DataFrame:
        record = F.struct(
            "ts", "received_at", text_digest("text").alias("digest")
        ).alias(name)
        return top_k_per_group(
            deliveries.withColumn(name, record), ["post_id"], order_by, 1
        ).select("post_id", name)

    return (
        get_first_deliveries(primary, "main", "received_at")
        .join(
            get_first_deliveries(secondary, "second", "received_at", "line_id"),
            "post_id",
            "full",
        )
        .groupBy(utc_date(F.coalesce("main.ts", "second.ts")).alias("day"))
        .agg(
            F.expr("count_if(second IS NULL) AS n_main_only"),
            F.expr("count_if(main IS NULL) AS n_second_only"),
            F.expr("count(main, second) AS n_both"),
            F.expr(
                "count_if(second.received_at < main.received_at) AS n_second_sooner"
            ),
            F.expr(
                "count(main, second) FILTER (WHERE main.digest IS DISTINCT FROM second.digest) AS n_other_text"
            ),
        )
    )


def compute_exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank ``percentiles`` of the integer column ``value_col``, grouped by ``key``.

    A coarse histogram locates the bin containing each percentile, and only that bin's values are
    sorted. No task has to sort an entire group, however large.
    """
    binned = df.select(
        key, value_col, floor_div(F.col(value_col), _VALUES_PER_BIN).alias("bin")
    )
    window = Window.partitionBy(key)
    percentile_bins = (
        binned.groupBy(key, "bin")
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(window),
                "through": F.sum("count").over(window.orderBy("bin")),
            }
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles.values()))))
        .selectExpr(
            key,
            "bin",
            "percent",
            "count",
            "(total * percent + 99) div 100 - (through - count) AS needed",
        )
        .filter("needed BETWEEN 1 AND count")
        .drop("count")
    )
    candidates = (
        binned.groupBy(key, "bin", value_col)
        .count()
        .join(percentile_bins, [key, "bin"])
        .withColumn(
            "through",
            F.sum("count").over(Window.partitionBy(key, "percent").orderBy(value_col)),
        )
        .filter("through >= needed")
    )
    return candidates.groupBy(key).agg(
        *[
            F.min(F.when(F.col("percent") == pct, F.col(value_col))).alias(name)
            for name, pct in percentiles.items()
        ]
    )
