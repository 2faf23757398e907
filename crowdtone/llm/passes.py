"""Run a job in multiple passes, trading extra input scans for lower scratch disk usage."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.operators.staging import checkpoint
from crowdtone.session import rebind_to_session

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_in_passes(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], n_passes: int
) -> DataFrame:
    """Apply a row-wise ``transform`` to ``docs`` one hash shard at a time and union the results.

    Every document belongs to exactly one shard. Each shard's result is checkpointed and its shuffle files
    are released before the next pass, so executors hold shuffle files for one shard at a time, and losing an
    executor costs at most one shard's work.
    """
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(n_passes))
    results = [
        materialize_with_shuffle_cleanup(transform(docs.filter(shard == i)), checkpoint)
        for i in range(n_passes)
    ]
    return reduce(DataFrame.union, results)


def materialize_with_shuffle_cleanup(
    df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Store ``df`` with ``materialize`` and have Spark clean up its shuffle files eagerly.

    Cleanup is enabled in a copy of the session, so it can't affect other queries.
    """
    spark = df.sparkSession
    cleanup_session = df.sparkSession.newSession()
    for key, value in {**spark.conf.getAll, _SHUFFLE_CLEANUP_CONF: "true"}.items():
        if cleanup_session.conf.isModifiable(key):
            cleanup_session.conf.set(key, value)
    return rebind_to_session(spark, materialize(rebind_to_session(cleanup_session, df)))
