"""Definitions of the persisted tables shared between jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from crowdtone.functions.clock import batch_start
from crowdtone.sources.table import Table


def open_lexicon_table(spark: SparkSession, path: str) -> Table:
    """Open the lexicon table, which stores exact decimal scores."""
    return Table(spark, path, key=["lexicon", "term"])


def open_rated_table(spark: SparkSession, path: str) -> Table:
    """Open the rated posts table, which stores all post columns and exact decimal score totals."""
    return Table(spark, path, key=["post_id"])


def result_log(spark: SparkSession, path: str) -> Table:
    """Open the main job's result log: JSON Lines partitioned by day, with a ``batch_id`` in each record."""
    batch_start_ts = batch_start(F.col("batch_id"))
    return Table(
        spark,
        path,
        key=["batch_id"],
        clock=batch_start_ts,
        file_format="json",
        folds=False,
    )
