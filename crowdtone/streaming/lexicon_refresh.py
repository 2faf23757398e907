"""Rate a stream of posts with daily lexicon updates, without restarting the query."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.functions.clock import (
    DAY,
    period_number,
    period_start,
    add_micros,
    utc_date,
)
from crowdtone.operators.edits import get_valid_edits, build_lexicon_history
from crowdtone.operators.scoring import Vocabulary, rate_posts
from crowdtone.sources.inputs import DataLocation
from crowdtone.streaming.job import AVAILABLE_NOW, TriggerConfig
from crowdtone.streaming.live_view import PostLedger


class DailyLexiconRater(PostLedger):
    """Appends to ``ratings``, rating each post with the lexicon edits made before its arrival day.

    The edits are checked before every micro-batch, and the vocabulary is rebuilt if there are new ones.
    """

    post_columns = ()
    ledger_name = "ratings"
    ledger_clock = "received_at"

    def __init__(
        self, spark: SparkSession, data: DataLocation, output: str | None = None
    ):
        super().__init__(spark, data, output)
        self._edits_per_day: dict[int, int] | None = None
        self._vocabulary: Vocabulary | None = None

    def arrival_fact(self) -> Column:
        return utc_date("received_at")

    def describe(self, posts: DataFrame) -> DataFrame:
        self._take_up_edits()
        previous_day_end = add_micros(period_start("received_at", DAY), -1)
        return (
            rate_posts(posts, self._vocabulary, as_of=previous_day_end)
            .withColumn("lexicon_day", self.arrival_fact())
            .withColumn("n_edits", self._edits_before_lexicon_day())
            .select("post_id", "received_at", "lexicon_day", "n_edits", "ratings")
        )

    def result(self) -> DataFrame:
        return self.ledger.read().drop("received_at")

    def _take_up_edits(self) -> None:
        edits = self.corpus.table("lexicon_edits")
        daily_counts = (
            get_valid_edits(edits)
            .groupBy(period_number("edited_at", DAY))
            .agg(F.count_distinct("edit_id"))
        )
        edits_per_day = dict(sorted(daily_counts.collect()))
        if edits_per_day != self._edits_per_day:
            history = build_lexicon_history(self.corpus.lexicons(), edits)
            self._vocabulary = Vocabulary.of_lexicons(history, self.corpus.stopwords)
            self._edits_per_day = edits_per_day

    def _edits_before_lexicon_day(self) -> Column:
        cumulative_counts = zip(
            self._edits_per_day, accumulate(self._edits_per_day.values())
        )
        cases = [
            f"WHEN unix_date(lexicon_day) > {day} THEN {n_edits}L"
            for day, n_edits in cumulative_counts
        ]
        return F.expr(
            f"CASE {' '.join(reversed(cases))} ELSE 0L END" if cases else "0L"
        )


def stream_lexicon_refresh(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Rate incoming posts with the lexicons as of their arrival day, loading new edits while running."""
    return DailyLexiconRater(spark, data, output).run(pace)
