"""Change log tables for workloads that update a few keys every few seconds."""

from __future__ import annotations

from collections.abc import Container, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.sources.table import Table


class ChangeLog(Table):
    """An append-only table in which an update writes only the changed rows.

    Each row stores the ``epoch`` that wrote it and a ``withdrawn`` flag that marks tombstones. A tombstone retracts
    rows with the same key from earlier epochs. Retracted rows are dropped when their files are compacted.
    """

    def record(
        self, inserts: DataFrame, epoch: int, withdrawn: DataFrame | None = None
    ) -> None:
        """Append ``inserts`` and tombstones for ``withdrawn``, which needs only the key and ``clock`` columns."""
        changes = inserts.withColumn("withdrawn", F.lit(False))
        if withdrawn is not None:
            changes = changes.unionByName(
                withdrawn.withColumn("withdrawn", F.lit(True)), allowMissingColumns=True
            )
        self.append(
            changes.select(
                *inserts.columns, "withdrawn", F.lit(epoch).cast("long").alias("epoch")
            ),
            epoch,
        )

    def read(self, days: Container[int] | None = None) -> DataFrame:
        """Return the active rows."""
        changes = super().read(days)
        # Read the table metadata after listing the files, so a concurrent write is always detected.
        return get_active_rows(changes, self.key, one_epoch=self.note().version == 0)

    def _condensed(self, df: DataFrame) -> DataFrame:
        return _drop_retracted_rows(df, self.key)


def get_active_rows(
    changes: DataFrame, key_columns: Sequence[str], one_epoch: bool = False
) -> DataFrame:
    """Return the rows in ``changes`` that are neither retracted nor tombstones.

    Rows from the same epoch can't retract each other, so ``one_epoch`` skips the self-join.
    """
    unretracted = changes if one_epoch else _drop_retracted_rows(changes, key_columns)
    return unretracted.filter("NOT withdrawn").drop("withdrawn", "epoch")


def _drop_retracted_rows(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    aliased_keys = [F.col(name).alias(f"withdrawn_{name}") for name in key_columns]
    latest_tombstones = (
        changes.filter("withdrawn")
        .groupBy(*aliased_keys)
        .agg(F.max("epoch").alias("withdrawn_in"))
    )
    key_conditions = [F.col(name) == F.col(f"withdrawn_{name}") for name in key_columns]
    return changes.join(
        latest_tombstones,
        [*key_conditions, F.col("epoch") < F.col("withdrawn_in")],
        "left_anti",
    )
