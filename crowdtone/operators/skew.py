"""Mitigate data skew by spreading hot keys, such as viral posts or automated accounts, across many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.operators.staging import prepare_lookup_with_metrics

ROWS_PER_SALT_SETTING = "spark.crowdtone.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 10_000

# Enough to occupy every core of a large cluster. Keys that exceed this cap get more rows per salt.
_MAX_SALTS = 50_000


def with_range_slices(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal sizes despite skew, and add the partition id as ``slice``.

    Range boundaries are sampled, so checkpoint ``df`` first, and checkpoint the result too if it is reused.
    """
    return df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())


class KeySalter:
    """Finds the hot keys in a DataFrame of distinct rows and assigns each a number of salt buckets.

    Joining the outputs of ``deal`` and ``copy`` on the key and ``salt`` is equivalent to a plain join on the key.
    """

    def __init__(self, skewed_df: DataFrame, key: str):
        rows_per_salt = int(
            skewed_df.sparkSession.conf.get(
                ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)
            )
        )
        n_salts = F.least(F.ceil(F.count("*") / rows_per_salt), F.lit(_MAX_SALTS))
        salt_counts = skewed_df.groupBy(key).agg(n_salts.alias("n_salts"))
        self._hot, metrics = prepare_lookup_with_metrics(
            salt_counts.filter("n_salts > 1"), n_keys=F.count(key)
        )
        self._key = key
        self.needed = metrics["n_keys"] > 0

    def deal(self, skewed_df: DataFrame) -> DataFrame:
        """Add ``salt``, the row's hash modulo the number of salt buckets for its key."""
        salt = F.pmod(F.xxhash64(*skewed_df.columns), "n_salts")
        return self._with_counts(skewed_df).withColumn("salt", salt).drop("n_salts")

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per ``salt`` value of its key."""
        return (
            self._with_counts(lookup_df)
            .withColumn("salt", F.expr("explode(sequence(0, n_salts - 1))"))
            .drop("n_salts")
        )

    def _with_counts(self, df: DataFrame) -> DataFrame:
        if not self.needed:
            return df.withColumn("n_salts", F.lit(1).cast("long"))
        return df.join(self._hot, self._key, "left").withColumn(
            "n_salts", F.coalesce("n_salts", F.lit(1))
        )


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left or semi join, salting any hot keys. The rows of ``skewed_df`` must be distinct.

    Rows are counted per key first. A hot key's rows are salted by row hash, and its rows in ``lookup_df``
    are replicated to every salt bucket. All other keys are joined as usual.
    """
    salter = KeySalter(skewed_df, key)
    if not salter.needed:
        return skewed_df.join(lookup_df, key, how)
    return (
        salter.deal(skewed_df)
        .join(salter.copy(lookup_df), [key, "salt"], how)
        .drop("salt")
    )
