"""Byte-level BPE implemented as joins, using a table of distinct words to encode and a piece table to decode.

A word starts at every space or line feed that follows a non-whitespace character, and at every period or
comma that follows a-z. No byte-level token spans these boundaries, so a text's token ids are the
concatenation of its words' token ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from crowdtone.llm.batches import (
    Batches,
    lengths_to_offsets,
    iter_chunks,
    from_list_array,
    map_batches,
    lookup_indices,
    to_list_array,
)
from crowdtone.llm.documents import select_texts
from crowdtone.llm.frequent import find_min_broadcast_count
from crowdtone.llm.passes import materialize_with_shuffle_cleanup
from crowdtone.llm.subwords import SharedTokenizer
from crowdtone.operators.staging import checkpoint, stage_to_parquet

DEFAULT_BROADCAST_BYTES = 24 * 1024 * 1024

# Unicode White_Space characters, matching the definition of whitespace in the tokenizer's own regex.
_WHITESPACE_CHARS = r"\x20\x09-\x0D\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_WORD_START_PATTERN = rf"(?=[ \n.,])(?:(?<=[a-z])|(?![.,])(?<=[^{_WHITESPACE_CHARS}]))"
_WORDS_PER_CHUNK = 400_000
_MAX_PIECES = 1 << 20

# Subtracted from ids before they are stored or shuffled, so that a typical vocabulary fits in int16.
_ID_OFFSET = 1 << 15

# Number of ids joined per row when decoding. Per-row overhead is far higher than the cost of an id lookup.
_IDS_PER_ROW = 16


@dataclass(frozen=True)
class WordTable:
    """The distinct words of a corpus and their ``ids`` minus ``_ID_OFFSET``. Only common words are broadcast."""

    common: Broadcast[pa.Table]
    rare: DataFrame


def build_word_table(
    docs: DataFrame, tokenizer_path: str, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> WordTable:
    """Count the words in ``docs``, tokenize each distinct word once, and materialize the result."""
    _load_byte_level_definition(tokenizer_path)
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    id_type, sql_type = (
        (np.int16, "smallint")
        if tokenizer.open().n_ids <= 2 * _ID_OFFSET
        else (np.int32, "int")
    )

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                batch["words"].flatten().value_counts().flatten(), ["word", "count"]
            )

    def encode_words(batches: Batches) -> Batches:
        for batch in batches:
            ids, offsets = from_list_array(
                tokenizer.open().encode_words(batch["word"].to_pylist())
            )
            yield batch.append_column(
                "ids", to_list_array((ids - _ID_OFFSET).astype(id_type), offsets)
            )

    partial_counts = map_batches(
        _pretokenize(docs).select("words"), count_words, "word string, count long"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    encoded = map_batches(
        counts, encode_words, f"word string, count long, ids array<{sql_type}>"
    )
    words = materialize_with_shuffle_cleanup(encoded, stage_to_parquet)
    row_bytes = 8 + F.octet_length("word") + id_type().itemsize * F.size("ids")
    is_common = F.col("count") >= find_min_broadcast_count(
        words, row_bytes, broadcast_bytes
    )
    common_words = words.filter(is_common).drop("count").toArrow().combine_chunks()
    return WordTable(
        docs.sparkSession.sparkContext.broadcast(common_words),
        words.filter(~is_common).drop("count"),
    )


def encode(docs: DataFrame, word_table: WordTable) -> DataFrame:
    """Return ``(doc_id, ids)`` for every row of ``docs``, matching the tokenizer's output on the full text.

    Common words are encoded with a map-side lookup, so frequent words never become shuffle keys. Data is
    shuffled as segments: the ids of consecutive common words plus the following rare word, whose ids come
    from a join. Each document's segments are then concatenated in position order.

    A null or empty text produces no ids. Rows with a null or duplicate ``doc_id`` are encoded independently.
    The job fails if a word is missing from ``word_table``.
    """
    common_words = word_table.common

    def encode_common_words(batches: Batches) -> Batches:
        return (
            _encode_segments(chunk, common_words.value)
            for chunk in iter_chunks(batches, "words", _WORDS_PER_CHUNK)
        )

    # Sort so that the generated row ids are deterministic across task retries.
    words = _pretokenize(docs.sortWithinPartitions("doc_id", "text")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    ids_type = dict(word_table.rare.dtypes)["ids"]
    segments = map_batches(
        words,
        encode_common_words,
        f"row long, doc_id long, position long, ids {ids_type}, word string",
    )
    # Salt null join keys (segments with no rare word) to avoid skew. The trailing space prevents matching a real word.
    join_key = F.coalesce("word", F.concat(F.col("row").cast("string"), F.lit(" ")))
    rare_ids = F.when(F.col("word").isNull(), F.array()).otherwise(
        F.coalesce(
            "rare_ids", F.raise_error(F.concat(F.lit("The word table lacks "), "word"))
        )
    )
    return (
        segments.join(
            word_table.rare.toDF("rare_word", "rare_ids"),
            join_key == F.col("rare_word"),
            "left",
        )
        .select(
            "row",
            "doc_id",
            F.struct("position", F.concat("ids", rare_ids).alias("ids")).alias(
                "stretch"
            ),
        )
        .repartition("row")
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list("stretch")).alias("stretches"))
        .select(
            "doc_id",
            F.transform(F.flatten("stretches.ids"), lambda x: x + _ID_OFFSET).alias(
                "ids"
            ),
        )
    )


def build_piece_table(spark: SparkSession, tokenizer_path: str) -> DataFrame:
    """Build an ``(id, piece)`` table that maps each token id to its bytes, including special tokens."""
    definition = _load_byte_level_definition(tokenizer_path)
    # Printable bytes map to themselves. The rest map, in order, to the code points after U+00FF.
    alphabet = sorted(ByteLevel.alphabet())
    unprintable = [byte for byte in range(256) if chr(byte) not in alphabet]
    byte_decoder = dict(zip(map(ord, alphabet[-len(unprintable) :]), unprintable))
    vocabulary = definition["model"]["vocab"]
    pieces = {
        token_id: piece.translate(byte_decoder).encode("latin-1")
        for piece, token_id in vocabulary.items()
    }
    pieces |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    table = pa.table(
        {"id": pa.array(pieces, pa.int32()), "piece": list(pieces.values())}
    )
    return checkpoint(spark.createDataFrame(table))


def decode(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """Replace the ``ids`` column with ``text`` by joining each id to its piece. Other columns are preserved.

    As in the tokenizer, unknown ids are skipped and invalid UTF-8 is replaced with U+FFFD. Null or empty
    ``ids`` decode to an empty string. The broadcast join keeps each row's ids contiguous and avoids a shuffle.
    """
    lanes = range(_IDS_PER_ROW)
    starts_expr = f"sequence(0, greatest(size(ids) - 1, 0), {_IDS_PER_ROW})"
    id_fields = ", ".join(f"get(ids, start + {lane}) AS id{lane}" for lane in lanes)
    rows = encoded.select(
        F.struct("*")
        .withField("ids", F.lit(0))
        .withField("text", F.lit(0))
        .alias("row"),
        "ids",
    )
    tokens = rows.selectExpr(
        "row", f"inline(transform({starts_expr}, start -> struct(start, {id_fields})))"
    )
    for lane in lanes:
        tokens = tokens.join(
            F.broadcast(pieces.toDF(f"id{lane}", f"piece{lane}")), f"id{lane}", "left"
        )
    concat_expr = " || ".join(f"coalesce(piece{lane}, X'')" for lane in lanes)
    tokens = tokens.selectExpr(
        "if(start = 0, row, NULL) AS first_of", f"{concat_expr} AS piece"
    )
    texts = map_batches(
        tokens,
        _decode_batches,
        tokens.selectExpr("first_of", "'' AS text").schema.toNullable().toDDL(),
    )
    return texts.select(
        *[
            F.col("first_of")[name].alias(name)
            for name in encoded.drop("ids", "text").columns
        ],
        "text",
    )


def _pretokenize(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(
        "doc_id", F.split("text", _WORD_START_PATTERN).alias("words")
    )


def _encode_segments(batch: pa.RecordBatch, common_words: pa.Table) -> pa.RecordBatch:
    """Encode common words into segments that end at a rare word or at the end of the document.

    A segment's position is the index of its last word within the document.
    """
    words = batch["words"].flatten()
    doc_offsets = lengths_to_offsets(batch["words"].value_lengths().to_numpy())
    dict_encoded = words.dictionary_encode()
    common_indices = lookup_indices(common_words["word"], dict_encoded.dictionary)
    word_ids = (
        common_words["ids"]
        .take(pa.array(common_indices, mask=common_indices < 0))
        .fill_null([])
    )
    ids, id_offsets = from_list_array(word_ids.take(dict_encoded.indices))
    is_rare = (common_indices < 0)[dict_encoded.indices.to_numpy()]
    last_word_indices = np.union1d(np.flatnonzero(is_rare), doc_offsets[1:] - 1)
    doc_indices = np.searchsorted(doc_offsets, last_word_indices, "right") - 1
    return pa.record_batch(
        {
            "row": batch["row"].take(doc_indices),
            "doc_id": batch["doc_id"].take(doc_indices),
            "position": last_word_indices - doc_offsets[doc_indices],
            "ids": to_list_array(ids, np.append(0, id_offsets[last_word_indices + 1])),
            "word": words.take(
                pa.array(last_word_indices, mask=~is_rare[last_word_indices])
            ),
        }
    )


def _decode_batches(batches: Batches) -> Batches:
    for tokens in _rebatch_by_document(batches):
        doc_starts = pc.indices_nonzero(tokens["first_of"].is_valid()).to_numpy()
        doc_bytes = pc.binary_join(
            to_list_array(tokens["piece"], [*doc_starts, len(tokens)]), b""
        )
        texts = [text.decode(errors="replace") for text in doc_bytes.to_pylist()]
        yield pa.record_batch(
            {
                "first_of": tokens["first_of"].take(doc_starts),
                "text": pa.array(texts, pa.string()),
            }
        )


def _rebatch_by_document(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream of token rows so that no document spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        doc_starts = pc.indices_nonzero(batch["first_of"].is_valid())
        if len(doc_starts):
            last_start = doc_starts[-1].as_py()
            yield pa.concat_batches([*pending, batch.slice(0, last_start)])
            pending, batch = [], batch.slice(last_start)
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _load_byte_level_definition(tokenizer_path: str) -> dict:
    definition = json.loads(Path(tokenizer_path).read_bytes())
    pre_tokenizer = definition["pre_tokenizer"] or {}
    uses_standard_split = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not uses_standard_split
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    if any(
        token["rstrip"] or set(token["content"]) & set(" \n.,")
        for token in definition["added_tokens"]
    ):
        raise ValueError(f"{tokenizer_path} has added tokens that reach across words.")
    if len(definition["model"]["vocab"]) > _MAX_PIECES:
        raise ValueError(f"{tokenizer_path} has too many pieces to broadcast.")
    return definition
