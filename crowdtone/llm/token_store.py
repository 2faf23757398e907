"""Storage for a corpus as a single stream of token ids, in bit-packed files that tasks write and read in parallel.

A store is a folder with data files under ``ids`` and a Parquet ``manifest`` that records each file's offset in
the stream. The manifest is written last and lists only the files of task attempts that Spark accepted, so
readers never see output from discarded attempts or failed jobs.
"""

from __future__ import annotations

import uuid
from itertools import chain, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.llm.batches import (
    Batches,
    lengths_to_offsets,
    iter_chunks,
    map_batches,
    find_run_offsets,
    to_list_array,
)
from crowdtone.llm.bit_packing import PackedReader, PackedWriter, min_bit_width
from crowdtone.llm.documents import select_texts
from crowdtone.llm.ordering import with_prefix_sum
from crowdtone.llm.subwords import SharedTokenizer
from crowdtone.llm.task_files import (
    create_file_atomically,
    create_output_folder,
    open_file,
)
from crowdtone.sources.files import Folder

DEFAULT_FILE_IDS = 1 << 26

_IDS_PER_BATCH = 1 << 20


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    output: str | None = None,
    ids_per_file: int = DEFAULT_FILE_IDS,
) -> str:
    """Tokenize and write all documents in ascending ``doc_id`` order. Return the store's folder, which must be new.

    Each document is stored as its token ids followed by ``end_id``; a null or empty text is just ``end_id``.
    Null ids sort first, and rows with duplicate ids are all stored, ordered by a hash of their text.
    The writer rolls over to a new file at a document boundary once it has written ``ids_per_file`` ids.
    """
    store = create_output_folder(docs.sparkSession, output)
    store_uri = store.uri()
    shared_tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        encoder = shared_tokenizer.open()
        partition_id = TaskContext.get().partitionId()
        bit_width = min_bit_width(max(encoder.n_ids, end_id + 1))
        chunks = iter_chunks(batches)
        for file_index, first_chunk in enumerate(chunks):
            name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.bits"
            with create_file_atomically(f"{store_uri}/ids/{name}") as stream:
                writer = PackedWriter(stream, bit_width)
                for chunk in chain([first_chunk], chunks):
                    writer.add(chunk["doc_id"], *encoder.encode(chunk["text"], end_id))
                    if writer.n_ids >= ids_per_file:
                        break
                writer.finish()
            entry = {
                "file": name,
                "part": partition_id,
                "number": file_index,
                "n_docs": writer.n_docs,
                "n_ids": writer.n_ids,
            }
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = ["doc_id", "text_hash"]
    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = map_batches(
        sorted_texts,
        write_partition,
        "file string, part long, number long, n_docs long, n_ids long",
    )
    manifest = with_prefix_sum(files, ["part", "number"], "n_ids", "start").drop(
        "part", "number"
    )
    manifest.write.parquet(f"{store.path}/manifest")
    return store.path


def read_tokens(spark: SparkSession, store_path: str) -> DataFrame:
    """Return ``(doc_id, start, ids)`` for every document in a store, where ``start`` is its offset in the stream."""
    store_uri = Folder(spark, store_path).uri()

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{store_uri}/ids/{entry['file']}") as stream:
                reader = PackedReader(stream)
                doc_ids, lengths = reader.documents()
                offsets = lengths_to_offsets(lengths)
                for first, stop in pairwise(
                    find_run_offsets(offsets[:-1] // _IDS_PER_BATCH)
                ):
                    ids = to_list_array(
                        reader.read(offsets[first], offsets[stop]),
                        offsets[first : stop + 1] - offsets[first],
                    )
                    starts = entry["start"] + offsets[first:stop]
                    yield pa.record_batch(
                        {"doc_id": doc_ids[first:stop], "start": starts, "ids": ids}
                    )

    return map_batches(
        _repartition_by_file(_read_manifest(spark, store_path)),
        read_partition,
        "doc_id long, start long, ids array<int>",
    )


def read_span(spark: SparkSession, store_path: str, start: int, stop: int) -> DataFrame:
    """Return the token ids at stream offsets ``[start, stop)``, as one ``(start, ids)`` row per overlapping file."""
    store_uri = Folder(spark, store_path).uri()

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{store_uri}/ids/{entry['file']}") as stream:
                ids = PackedReader(stream).read(
                    entry["first"] - entry["start"], entry["stop"] - entry["start"]
                )
            yield pa.record_batch(
                {
                    "start": [entry["first"]],
                    "ids": to_list_array(ids, lengths_to_offsets([len(ids)])),
                }
            )

    overlap_bounds = {
        "first": F.greatest("start", F.lit(start)),
        "stop": F.least(F.expr("start + n_ids"), F.lit(stop)),
    }
    overlapping_files = (
        _read_manifest(spark, store_path)
        .withColumns(overlap_bounds)
        .filter("first < stop")
    )
    return map_batches(
        _repartition_by_file(overlapping_files),
        read_partition,
        "start long, ids array<int>",
    )


def _read_manifest(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.parquet(f"{store_path}/manifest")


def _repartition_by_file(files: DataFrame) -> DataFrame:
    return files.repartitionByRange(max(1, files.count()), "start")
