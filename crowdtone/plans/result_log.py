"""Jobs that write, summarise and archive the result log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.functions.clock import batch_start, utc_date
from crowdtone.functions.sentiment import class_counts
from crowdtone.operators import distributions, results
from crowdtone.operators.posts import LANGUAGE, TRACKED_PHRASES
from crowdtone.operators.shaping import (
    filter_changed_groups,
    checksum_exprs,
    prune_by_id_range,
)
from crowdtone.operators.staging import checkpoint
from crowdtone.plans.corpus import Corpus
from crowdtone.session import resolve_output_folder
from crowdtone.sources.exported_log import ExportedLog
from crowdtone.sources.inputs import DataLocation
from crowdtone.sources.stored import result_log
from crowdtone.sources.table import Table, is_table, publish_table, read_table


class ArchiveMismatchError(RuntimeError):
    """Raised when the archived records don't match the source log."""


def append_results(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    phrases: Sequence[str] = TRACKED_PHRASES,
    language: str = LANGUAGE,
) -> DataFrame:
    """Upsert an archive's results into the JSON ``result_log`` and return the full log.

    An existing batch is overwritten only if it has changed, so retries are idempotent.
    """
    log = result_log(spark, f"{resolve_output_folder(spark, output)}/result_log")
    return _write_changed_batches(
        _compute_archive_results(Corpus(spark, data), phrases, language), log
    )


def export_results_json(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    phrases: Sequence[str] = TRACKED_PHRASES,
    language: str = LANGUAGE,
) -> DataFrame:
    """Upsert an archive's results into ``results_json``, the log read by report pages, and return all its lines.

    Each line has the keys Tweet, ratings and place, and is stored in its batch's partition. An existing batch
    is overwritten only if it has changed.
    """
    records = results.results_json(
        _compute_archive_results(Corpus(spark, data), phrases, language)
    )
    return _write_changed_batches(
        records,
        ExportedLog(spark, f"{resolve_output_folder(spark, output)}/results_json"),
    )


def sentiment_distribution(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write ``sentiment_distribution``: counts and shares of the log's positive, negative and neutral results.

    Uses the configured ``result_log`` or the one in ``output``, and builds one from the posts only if there is none.
    """
    output = resolve_output_folder(spark, output)
    records = _get_or_create_result_log(Corpus(spark, data), output)
    return publish_table(
        distributions.compute_sentiment_distribution(records),
        f"{output}/sentiment_distribution",
    )


def compact_result_log(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Compact the log's small files into ``result_archive``, partitioned by day, and return a daily summary.

    Only new or changed partitions are written. They are read back and verified against the log
    before being published. The log itself is not modified.
    """
    output = resolve_output_folder(spark, output)
    records = _get_or_create_result_log(Corpus(spark, data), output).withColumn(
        "day", utc_date(batch_start(F.col("batch_id")))
    )
    archive = Table(
        spark, f"{output}/result_archive", key=["day"], partition_by=["day"]
    )
    if archive.exists():
        records = filter_changed_groups(records, archive.read(), ["day"])
    # Rebalancing writes one file for a low-volume day and splits a high-volume day across many tasks.
    archive.upsert(
        records.hint("rebalance", "day"),
        verify=lambda written: verify_same_records(records, written),
    )

    archived = archive.read()
    daily_stats = archived.groupBy("day").agg(
        F.count("*").alias("n_results"),
        F.count_distinct("batch_id").alias("n_batches"),
        *class_counts(),
    )
    file_counts = (
        archived.select("day", "_metadata.file_path")
        .distinct()
        .groupBy("day")
        .agg(F.count("*").alias("n_files"))
    )
    return daily_stats.join(file_counts, "day")


def verify_same_records(expected: DataFrame, actual: DataFrame) -> None:
    """Raise ``ArchiveMismatchError`` if the DataFrames' row counts or checksums differ."""
    expected_stats, actual_stats = (
        df.agg(*checksum_exprs(expected.columns)).first() for df in (expected, actual)
    )
    if expected_stats != actual_stats:
        raise ArchiveMismatchError(
            f"The archive's {actual_stats.n_rows} records differ from the log's {expected_stats.n_rows}."
        )


def _compute_archive_results(
    corpus: Corpus, phrases: Sequence[str], language: str
) -> DataFrame:
    deduplicated = results.dedup_per_batch(
        results.filter_tracked_deliveries(corpus.deliveries, phrases, language)
    )
    return results.rate_results(deduplicated, corpus.vocabulary)


def _write_changed_batches(records: DataFrame, log: Table) -> DataFrame:
    """Upsert new or changed batches into ``log`` and return the full log."""
    if log.exists():
        records = checkpoint(records)
        log.upsert(
            filter_changed_groups(
                records,
                prune_by_id_range(log.read(), records, "batch_id"),
                ["batch_id"],
            )
        )
    else:
        log.append(records)
    return log.read()


def _get_or_create_result_log(corpus: Corpus, output: str) -> DataFrame:
    """Read the log, in either format, from its configured path or ``output``, or create one if there is none."""
    existing_paths = (
        path
        for name in ("result_log", "results_json")
        if is_table(corpus.spark, path := f"{output}/{name}")
    )
    log_path = corpus.locations.paths.get("result_log") or next(existing_paths, None)
    if not log_path:
        return append_results(corpus.spark, corpus.locations, output)
    log = read_table(corpus.spark, log_path)
    return results.parse_results(log) if "value" in log.columns else log
