"""Split a word count table into frequent words that fit in a broadcast and a long tail without hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BANDS_PER_DOUBLING = 8


def find_min_broadcast_count(
    word_counts: DataFrame, row_bytes: Column, max_bytes: int
) -> int:
    """Return the lowest ``count`` threshold such that all rows at or above it fit within ``max_bytes`` in total.

    Counts are grouped into log-scale bands, so at most about 500 rows are collected to the driver.
    """
    band = F.floor(_BANDS_PER_DOUBLING * F.log2("count"))
    bands = word_counts.groupBy(band).agg(
        F.max("count").alias("top"), F.sum(row_bytes).alias("n_bytes")
    )
    total_bytes = 0
    for max_count, n_bytes in sorted(
        bands.select("top", "n_bytes").collect(), reverse=True
    ):
        total_bytes += n_bytes
        if total_bytes > max_bytes:
            return max_count + 1
    return 1
