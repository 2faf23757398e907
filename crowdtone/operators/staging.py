"""Materialize intermediate results, collect metrics in the same pass, and broadcast those that are small enough.

All data is written to the shared folder, so it survives executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from crowdtone.session import resolve_output_folder, resolve_shared_folder
from crowdtone.sources.files import Folder

BROADCAST_LIMIT_SETTING = "spark.crowdtone.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_BYTES_PER_FIELD = 24
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

DataFrameWithMetrics = tuple[DataFrame, dict[str, Any]]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating the lineage."""
    resolve_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(rows: DataFrame, **metrics: Column) -> DataFrameWithMetrics:
    """Checkpoint ``rows`` and evaluate the aggregates in ``metrics`` in the same pass."""
    return _materialize_with_metrics(rows, checkpoint, metrics)


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back, for use in iterative self-joins.

    A checkpoint inherits the optimizer's size estimate. Each self-join squares that estimate, until planning
    takes longer than execution. Parquet files report their actual size. They are removed when the application exits.
    """
    path = resolve_output_folder(rows.sparkSession, None)
    rows.write.parquet(path)
    Folder(rows.sparkSession, path).remove_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_to_parquet_with_metrics(
    rows: DataFrame, **metrics: Column
) -> DataFrameWithMetrics:
    """Like ``stage_to_parquet``, but also evaluate the aggregates in ``metrics`` in the same pass."""
    return _materialize_with_metrics(rows, stage_to_parquet, metrics)


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join, and add a broadcast hint if its measured size is within the limit.

    Above the limit, no hint is added. Spark then uses a shuffle join, and adaptive query execution
    splits skewed partitions.
    """
    return prepare_lookup_with_metrics(rows)[0]


def prepare_lookup_with_metrics(
    rows: DataFrame, **metrics: Column
) -> DataFrameWithMetrics:
    """Like ``prepare_lookup``, but also evaluate the aggregates in ``metrics`` in the same pass."""
    checkpointed, metric_values = checkpoint_with_metrics(
        rows, n_bytes=_total_bytes(rows), **metrics
    )
    limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return (
        F.broadcast(checkpointed) if metric_values["n_bytes"] <= limit else checkpointed
    ), metric_values


def _materialize_with_metrics(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    metrics: Mapping[str, Column],
) -> DataFrameWithMetrics:
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized, observation.get


def _total_bytes(rows: DataFrame) -> Column:
    size_exprs = [str(_BYTES_PER_FIELD * len(rows.columns))] + [
        f"coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")
