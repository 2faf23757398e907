"""Compute prefix sums and evenly sized runs over a global sort order, without a single-partition bottleneck."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from crowdtone.llm.batches import ship_package
from crowdtone.operators.skew import with_range_slices
from crowdtone.operators.staging import checkpoint, prepare_lookup

# Each run takes 8 bytes in the broadcast, plus 9 per sort column: at most 55 MB for two columns.
DEFAULT_MAX_RUNS = 1 << 21


def with_prefix_sum(
    df: DataFrame, sort_cols: Sequence[str], size_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``size_col`` over all preceding rows when ordered by ``sort_cols``.

    Rows are range-partitioned into slices, so only the per-slice totals pass through a single task.
    """

    def sum_preceding(window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(size_col).over(frame), F.lit(0))

    sliced = checkpoint(with_range_slices(checkpoint(df), *sort_cols))
    totals = sliced.groupBy("slice").agg(F.sum(size_col).alias(size_col))
    offsets = prepare_lookup(
        totals.select(
            "slice", sum_preceding(Window.orderBy("slice")).alias("slice_start")
        )
    )
    local_sums = sliced.withColumn(
        output_col, sum_preceding(Window.partitionBy("slice").orderBy(*sort_cols))
    )
    return local_sums.join(offsets, "slice").select(
        *df.columns, (F.col("slice_start") + F.col(output_col)).alias(output_col)
    )


def with_run_ids(
    df: DataFrame,
    sort_cols: Sequence[str],
    size: Column,
    run_size: int,
    max_runs: int = DEFAULT_MAX_RUNS,
) -> DataFrame:
    """Add an ascending ``run`` id that splits the sort order into ranges whose ``size`` totals about ``run_size``.

    ``sort_cols`` should be a few integer columns. Only keys and sizes are shuffled. Each row is then assigned
    its run map-side, by a binary search over the runs' first keys. The run size is increased if there would be
    more than ``max_runs`` runs. Nulls sort first, and rows with equal keys share a run. ``df`` is read twice,
    and the result doesn't depend on its partitioning.
    """
    key = F.struct(*sort_cols)
    totals = with_prefix_sum(
        df.groupBy(*sort_cols).agg(F.sum(size).alias("size")),
        sort_cols,
        "size",
        "before",
    )
    run_size = max(
        run_size, (totals.agg(F.sum("size")).first()[0] or 0) // max_runs + 1
    )
    runs = totals.groupBy(F.expr(f"before div {run_size}").alias("run")).agg(
        F.min_by(key, "before").alias("first")
    )
    runs = runs.toArrow().sort_by("run")
    broadcast_runs = df.sparkSession.sparkContext.broadcast(
        (_to_sort_keys(runs["first"]), runs["run"].to_numpy())
    )

    @F.arrow_udf(LongType())
    def find_run_id(keys: pa.Array) -> pa.Array:
        first_keys, run_ids = broadcast_runs.value
        return pa.array(
            run_ids[np.searchsorted(first_keys, _to_sort_keys(keys), "right") - 1]
        )

    ship_package(df.sparkSession)
    return df.withColumn("run", find_run_id(key))


def _to_sort_keys(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert structs of integers to NumPy records that sort in the same order as in Spark."""
    fields = [
        field
        for column in keys.flatten()
        for field in (column.is_valid(), column.fill_null(0))
    ]
    return np.rec.fromarrays([field.to_numpy(zero_copy_only=False) for field in fields])
