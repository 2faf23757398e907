"""General-purpose DataFrame helpers shared by jobs: top-k, change detection, gap filling and output casts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from crowdtone.operators.staging import prepare_lookup


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark applies the limit within each task before the shuffle, so a skewed group shuffles only
    ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def prune_by_id_range(
    history: DataFrame, incoming: DataFrame, id_column: str
) -> DataFrame:
    """Filter ``history`` to ids at or above the minimum id in ``incoming``.

    Ids mostly increase over time, so this lower bound lets the scan skip old files.
    """
    return history.filter(F.col(id_column) >= incoming.agg(F.min(id_column)).first()[0])


def checksum_exprs(columns: Sequence[str]) -> list[Column]:
    """Return order-independent checksum aggregates for comparing two datasets without shuffling their rows."""
    return [
        F.count("*").alias("n_rows"),
        F.sum(F.xxhash64(*columns).cast("decimal(20)")).alias("hash_sum"),
    ]


def filter_changed_groups(
    current: DataFrame, previous: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``current`` whose group is new or has changed since ``previous``."""
    current_checksums, previous_checksums = (
        df.groupBy(*group_by).agg(*checksum_exprs(current.columns))
        for df in (current, previous)
    )
    return current.join(
        prepare_lookup(
            current_checksums.subtract(previous_checksums).select(*group_by)
        ),
        list(group_by),
        "left_semi",
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)}),
        schema,
    )


def build_grid(spark: SparkSession, **dimensions: Iterable) -> DataFrame:
    """Return the Cartesian product of the literal values in ``dimensions``."""
    grid = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.drop("id")


def fill_missing_combinations(counts: DataFrame, **dimensions: Iterable) -> DataFrame:
    """Return a row for every combination of ``dimensions``, filling missing counts with zero."""
    return (
        build_grid(counts.sparkSession, **dimensions)
        .join(counts, list(dimensions), "left")
        .fillna(0)
    )


def unpivot_expr(
    label_column: str, values_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that unpivots a wide row into one row per label, stored in ``label_column``."""
    structs = [
        F.struct(
            F.lit(label).alias(label_column),
            *[value.alias(column) for column, value in values.items()],
        )
        for label, values in values_by_label.items()
    ]
    return F.inline(F.array(*structs))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after all exact comparisons and sums are done."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
