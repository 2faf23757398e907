"""Daily sentiment totals, maintained through incremental loads of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.functions.clock import DAY, period_number, utc_date
from crowdtone.functions.sentiment import class_counts
from crowdtone.operators.posts import nullify_unrated_texts, first_deliveries
from crowdtone.operators.scoring import Vocabulary, rate_nullable_texts
from crowdtone.operators.shaping import prune_by_id_range
from crowdtone.operators.staging import checkpoint
from crowdtone.plans.corpus import Corpus
from crowdtone.session import resolve_output_folder
from crowdtone.sources.change_log import ChangeLog
from crowdtone.sources.inputs import DataLocation
from crowdtone.sources.table import Table


class DailyTotals:
    """Maintains three tables that each load updates in order, using the same load number.

    ``seen_posts`` holds every received post, with null ``ratings`` if it was filtered out.
    ``daily_totals`` has one row per event date. ``loads`` records the completed loads.
    """

    def __init__(self, spark: SparkSession, output: str, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.seen = ChangeLog(
            spark, f"{output}/seen_posts", key=["post_id"], clock="ts"
        )
        self.totals = Table(spark, f"{output}/daily_totals", key=["day"])
        self.loads = Table(spark, f"{output}/loads")

    def load(self, deliveries: DataFrame) -> None:
        """Rate and count posts that are new or arrived earlier than their stored version. Loads may be out of order."""
        self.finish_open_load()
        posts = first_deliveries(nullify_unrated_texts(deliveries))
        existing = None
        if self.seen.exists():
            existing = prune_by_id_range(self.seen.read(), deliveries, "post_id")
            arrivals = existing.selectExpr(
                "post_id AS known_id", "received_at AS known_arrival"
            )
            posts = posts.join(
                arrivals,
                F.expr("post_id = known_id AND received_at >= known_arrival"),
                "left_anti",
            )
        new_posts = checkpoint(
            rate_nullable_texts(posts, self.vocabulary).select(
                "post_id", "ts", "received_at", "ratings"
            )
        )
        superseded = (
            None
            if existing is None
            else existing.join(new_posts, "post_id", "left_semi")
        )
        self.seen.record(new_posts, self.loads.note().epoch + 1, superseded)
        self.finish_open_load()

    def finish_open_load(self) -> None:
        """Recompute totals for the days affected by the latest load, unless it is already marked complete."""
        load_number = self.seen.note().epoch
        if self.loads.has_epoch(load_number):
            return
        changes = self.seen.last_written()
        affected_days = {
            day
            for (day,) in changes.select(period_number("ts", DAY)).distinct().collect()
        }
        counts = aggregate_daily_counts(
            self.seen.read(affected_days).filter("ratings IS NOT NULL")
        )
        self.totals.upsert(
            counts, load_number, removed=changes.select(utc_date("ts").alias("day"))
        )
        load_record = changes.filter("NOT withdrawn").agg(
            F.lit(load_number).alias("load"),
            F.count("*").alias("n_new_posts"),
            F.max("received_at").alias("last_arrival"),
        )
        self.loads.append(load_record, load_number)


def aggregate_daily_counts(rated: DataFrame) -> DataFrame:
    """Aggregate by event date: class counts, the number of posts received on a later day, and the last arrival time."""
    return rated.groupBy(utc_date("ts").alias("day")).agg(
        *class_counts(),
        F.count_if(utc_date("received_at") > utc_date("ts")).alias("n_arrived_later"),
        F.max("received_at").alias("last_arrival"),
    )


def refresh_daily_totals(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    loads: int = 3,
) -> DataFrame:
    """Update ``daily_totals`` with deliveries since the last run, correcting earlier days for late-arriving posts.

    The backlog is every file not listed in ``loaded_files``, regardless of its arrival times. It is split
    into ``loads`` equal arrival-time intervals, so a failure loses at most one interval's work.
    """
    corpus = Corpus(spark, data)
    output = resolve_output_folder(spark, output)
    store = DailyTotals(spark, output, corpus.vocabulary)
    loaded_files = Table(spark, f"{output}/loaded_files")
    store.finish_open_load()

    files = corpus.files("posts")
    files = checkpoint(
        files.subtract(loaded_files.read()) if loaded_files.exists() else files
    )
    backlog = corpus.table("posts", files=[row.path for row in files.collect()])
    min_ts, max_ts = backlog.agg(
        F.unix_micros(F.min("received_at")), F.unix_micros(F.max("received_at"))
    ).first()
    if min_ts is not None:
        interval = (max_ts - min_ts) // loads + 1
        for start in range(min_ts, max_ts + 1, interval):
            bounds = [
                F.timestamp_micros(F.lit(micros))
                for micros in (start, start + interval - 1)
            ]
            store.load(backlog.filter(F.col("received_at").between(*bounds)))
    elif not store.totals.exists():
        store.load(backlog)
    loaded_files.append(files)
    return store.totals.read()
