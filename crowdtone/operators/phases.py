"""Sentiment analysis by match phase. Input posts have one row per post and ``topic``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.clock import (
    HOUR,
    MINUTE,
    elapsed_micros,
    floor_div,
    period_number,
    add_micros,
)
from crowdtone.functions.sentiment import (
    EMOTIONS,
    net_sentiment,
    class_counts,
    class_total,
    dominant_emotion,
    to_sentiment,
)
from crowdtone.functions.text import split_tokens
from crowdtone.operators.scoring import Vocabulary, score_posts
from crowdtone.operators.shaping import fill_missing_combinations, top_k_per_group
from crowdtone.operators.staging import checkpoint, prepare_lookup
from crowdtone.operators.tokens import drop_noise_tokens, remove_stopwords

GOAL_PHASES = ("goal scored", "goal conceded")

_MAX_SLOTS_PER_PERIOD = 256


def join_periods(
    topic_posts: DataFrame, periods: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each post to the ``periods`` of its topic where ``start_ts <= ts < end_ts``.

    Periods are exploded into the time slots they overlap. This turns the range join into an
    equi-join, so a post is only compared with the periods in its own slot.
    """
    periods = periods.filter("start_ts < end_ts")
    max_duration = (
        periods.agg(F.max(elapsed_micros("start_ts", "end_ts"))).first()[0] or 0
    )
    slot_width = max(HOUR, max_duration // _MAX_SLOTS_PER_PERIOD)
    slots = F.sequence(
        period_number("start_ts", slot_width), period_number("end_ts", slot_width)
    )
    period_slots = prepare_lookup(
        periods.withColumn("slot", F.explode(slots)).withColumnRenamed(
            "topic", "period_topic"
        )
    )
    same_slot = F.expr("topic = period_topic") & (
        period_number("ts", slot_width) == F.col("slot")
    )
    return topic_posts.join(
        period_slots, same_slot & F.expr("start_ts <= ts AND ts < end_ts"), how
    ).drop("period_topic", "slot")


def sentiment_by_phase(topic_posts: DataFrame, phases: DataFrame) -> DataFrame:
    """Count posts per sentiment class for every phase, with zeros for phases that have no posts."""
    return _fill_missing_phases(
        phases,
        join_periods(topic_posts, phases).groupBy("phase_id").agg(*class_counts()),
    )


def aggregate_emotions_by_phase(
    topic_posts: DataFrame, phases: DataFrame, emotions: Vocabulary
) -> DataFrame:
    """Return each phase's post count, token counts for the eight emotions, and ``dominant`` emotion."""
    scored = score_posts(
        join_periods(topic_posts, phases), emotions, key=["post_id", "phase_id"]
    )
    emotion_sums = [F.sum(name).alias(name) for name in EMOTIONS]
    counts = scored.groupBy("phase_id").agg(
        F.count("*").alias("n_posts"), *emotion_sums
    )
    return _fill_missing_phases(phases, counts).withColumn(
        "dominant", dominant_emotion()
    )


def build_goal_windows(
    phases: DataFrame, minutes_before: int = 15, minutes_after: int = 30
) -> DataFrame:
    """Return the time window around each goal, with its ``phase`` and ``goal_ts``."""
    return phases.filter(F.col("phase").isin(*GOAL_PHASES)).select(
        "topic",
        "phase",
        F.col("start_ts").alias("goal_ts"),
        add_micros("start_ts", -minutes_before * MINUTE).alias("start_ts"),
        add_micros("start_ts", minutes_after * MINUTE).alias("end_ts"),
    )


def aggregate_sentiment_around_goals(
    topic_posts: DataFrame,
    phases: DataFrame,
    minutes_before: int = 15,
    minutes_after: int = 30,
) -> DataFrame:
    """Compute sentiment class counts and mean rating by goal type and minute offset, across all goals."""
    goal_windows = build_goal_windows(phases, minutes_before, minutes_after)
    offset = (
        floor_div(elapsed_micros("goal_ts", "ts"), MINUTE)
        .cast("int")
        .alias("minute_offset")
    )
    counts = (
        join_periods(topic_posts, goal_windows)
        .groupBy("phase", offset)
        .agg(*class_counts())
    )
    filled_counts = fill_missing_combinations(
        counts, phase=GOAL_PHASES, minute_offset=range(-minutes_before, minutes_after)
    )
    return filled_counts.withColumn(
        "mean_rating", F.try_divide(net_sentiment(), class_total())
    )


def extract_phase_keywords(
    topic_posts: DataFrame, phases: DataFrame, stopwords: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the top terms per phase name, ranked by post count above that expected from all phases pooled."""
    posts = (
        join_periods(topic_posts, phases)
        .groupBy("post_id")
        .agg(F.collect_set("phase").alias("names"), F.first("text").alias("text"))
    )
    # A null name means any phase and a null term means any post, so one aggregation yields all marginal totals.
    wildcard = F.lit(None).cast("string")
    counts = checkpoint(
        posts.select(
            "names",
            F.explode(
                F.array_append(F.array_distinct(split_tokens("text")), wildcard)
            ).alias("term"),
        )
        .select("term", F.explode(F.array_append("names", wildcard)).alias("phase"))
        .groupBy("phase", "term")
        .agg(F.count("*").alias("n_posts"))
        .withColumn("pooled", F.max("n_posts").over(Window.partitionBy("term")))
        .filter("phase IS NOT NULL")
    )
    phase_sizes = counts.filter("term IS NULL").selectExpr(
        "phase", "n_posts AS phase_size", "pooled AS pool_size"
    )
    # Scaling the excess by the pool size gives an integer, so terms can be ranked without rounding error.
    scaled_excess_sql = "CAST(n_posts AS decimal(18)) * CAST(pool_size AS decimal(18)) - CAST(phase_size AS decimal(18)) * pooled"
    overrepresented = (
        remove_stopwords(drop_noise_tokens(counts), stopwords)
        .join(prepare_lookup(phase_sizes), "phase")
        .selectExpr("*", f"{scaled_excess_sql} AS scaled_excess")
        .filter("scaled_excess > 0")
    )
    ranked = top_k_per_group(
        overrepresented, ["phase"], [F.desc("scaled_excess"), "term"], top_k
    )
    return ranked.selectExpr(
        "phase",
        "rank",
        "term",
        "n_posts",
        "CAST(scaled_excess AS double) / pool_size AS excess",
    )


def count_phase_sentiment_transitions(
    topic_posts: DataFrame, phases: DataFrame
) -> DataFrame:
    """Count transitions in authors' sentiment class between consecutive phases of a match."""
    match_window = Window.partitionBy("match_id", "topic").orderBy(
        "phase_order", "phase_id"
    )
    author_sentiment = (
        join_periods(
            topic_posts, phases.withColumn("step", F.row_number().over(match_window))
        )
        .groupBy("match_id", "topic", "user_id", "step", "phase")
        .agg(to_sentiment(F.sum("ratings")).alias("mood"))
    )
    author_window = Window.partitionBy("match_id", "topic", "user_id").orderBy("step")
    return (
        author_sentiment.withColumn(
            "next", F.lead(F.struct("step", "phase", "mood")).over(author_window)
        )
        .filter("next.step = step + 1")
        .selectExpr(
            "phase AS from_phase",
            "next.phase AS to_phase",
            "mood AS from_mood",
            "next.mood AS to_mood",
        )
        .groupBy("from_phase", "to_phase", "from_mood", "to_mood")
        .agg(F.count("*").alias("n_transitions"))
    )


def _fill_missing_phases(phases: DataFrame, counts: DataFrame) -> DataFrame:
    all_phases = phases.select("phase_id", "match_id", "topic", "phase_order", "phase")
    return all_phases.join(counts, "phase_id", "left").fillna(0)
