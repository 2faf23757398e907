"""Pack documents, in order, into training sequences with a fixed maximum length.

Sequences end at document or sentence boundaries. Dynamic programming picks the splits that minimize total
padding and truncation penalties. For parallelism, the ordered corpus is divided at document boundaries into
runs of a few hundred sequences. Each run is solved exactly and ends with one short sequence.
Texts are shuffled only once, by run, regardless of corpus size.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.llm.batches import (
    Batches,
    iter_chunks,
    from_list_array,
    map_batches,
    positions_within_lists,
    find_run_offsets,
    to_list_array,
)
from crowdtone.llm.documents import select_texts
from crowdtone.llm.ordering import with_run_ids
from crowdtone.llm.subwords import Encoder, SharedTokenizer

DEFAULT_RUN_BYTES = 4 * 1024 * 1024

_SEQUENCES_PER_RUN = 1 << 32
_SENTENCE_END_PATTERN = re.compile(r"""[.!?]["')\]]*(</w>)?$""")
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting a document, measured in padding tokens.

    A sentence longer than ``longest_sentence`` tokens, such as a table or a list, may also be split
    every ``longest_sentence`` tokens.
    """

    between_sentences: int = 16
    inside_sentence: int = 128
    longest_sentence: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 4096,
    split_penalties: SplitPenalties = SplitPenalties(),
    run_bytes: int = DEFAULT_RUN_BYTES,
) -> DataFrame:
    """Pack ``docs``, returning ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`` for each piece.

    Each document is encoded with the tokenizer file and terminated with ``end_id``; a null or empty text is
    just ``end_id``. Sorting the pieces by ``sequence_id`` and ``offset`` gives all documents in ``doc_id`` order.
    Null ids come first, and rows with duplicate ids are all packed, ordered by text hash.

    Sequence ids have gaps between runs. The result doesn't depend on the input partitioning unless a run exceeds
    ``2 * run_bytes`` tokens, which requires a massively duplicated row or tens of terabytes of input.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one token.")
    shared_tokenizer = SharedTokenizer(docs.sparkSession, tokenizer)
    sort_cols = ["doc_id", "text_hash"]
    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    texts_with_runs = with_run_ids(
        texts, sort_cols, F.octet_length("text") + 1, run_bytes
    )
    partitioned = texts_with_runs.repartition("run").sortWithinPartitions(
        "run", *sort_cols
    )

    def pack_partition(batches: Batches) -> Batches:
        encoder = shared_tokenizer.open()
        for run_id, run_batches in groupby(
            _encode_by_run(batches, encoder, end_id), itemgetter(0)
        ):
            next_sequence_id = run_id * _SEQUENCES_PER_RUN
            for encoded in _concat_batches(
                map(itemgetter(1), run_batches), most_tokens=2 * run_bytes
            ):
                ids, doc_offsets = from_list_array(encoded["ids"])
                positions, penalties = find_candidate_splits(
                    _sentence_end_mask(encoder)[ids],
                    doc_offsets,
                    length,
                    split_penalties,
                )
                splits = np.array(
                    find_optimal_splits(positions.tolist(), penalties.tolist(), length)
                )
                yield _build_piece_batch(
                    encoded["doc_id"], ids, doc_offsets, splits, next_sequence_id
                )
                next_sequence_id += len(splits) - 1

    return map_batches(partitioned, pack_partition, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 4096) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, piece_offsets, ids)`` rows.

    Sequences are padded to ``length`` unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_padding = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(length - F.col("n_tokens"))
        .cast("int")
    )
    ids = F.concat(F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), n_padding))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )


def find_candidate_splits(
    is_sentence_end: np.ndarray,
    doc_offsets: np.ndarray,
    length: int,
    split_penalties: SplitPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate split positions, at most ``length`` apart, and their penalties."""
    boundaries = np.union1d(doc_offsets, np.flatnonzero(is_sentence_end) + 1)
    step = min(split_penalties.longest_sentence, length)
    n_splits = np.append((np.diff(boundaries) - 1) // step + 1, 1)
    step_idx = positions_within_lists(n_splits)
    positions = np.repeat(boundaries, n_splits) + step * step_idx
    penalties = np.where(
        step_idx > 0, split_penalties.inside_sentence, split_penalties.between_sentences
    )
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions, penalties


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost splits from the first position to the last, at most ``length`` apart.

    A sequence from split ``i`` to split ``j`` costs ``length - (positions[j] - positions[i]) + penalties[j]``.
    The best start for ``j`` is therefore the ``i`` within ``length`` that minimizes ``cost[i] + positions[i]``,
    which a monotonic queue provides in amortized constant time.
    """
    backpointers = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for split_idx in range(1, len(positions)):
        while positions[split_idx] - positions[queue[0][1]] > length:
            queue.popleft()
        window_min, backpointers[split_idx] = queue[0]
        cost_plus_position = window_min + length + penalties[split_idx]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, split_idx))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(backpointers[path[-1]])
    return [positions[split_idx] for split_idx in reversed(path)]


def _encode_by_run(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for chunk in iter_chunks(batches):
        encoded = pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "ids": to_list_array(*encoder.encode(chunk["text"], end_id)),
            }
        )
        run_ids = chunk["run"].to_numpy()
        for start, stop in pairwise(find_run_offsets(run_ids)):
            yield int(run_ids[start]), encoded.slice(start, stop - start)


def _concat_batches(batches: Batches, most_tokens: int) -> Batches:
    """Concatenate a run's batches into one.

    To bound memory, an oversized run (from duplicate rows or a very large corpus) is yielded as several batches.
    """
    pending, n_tokens = [], 0
    for batch in batches:
        if n_tokens > most_tokens:
            yield pa.concat_batches(pending)
            pending, n_tokens = [], 0
        pending.append(batch)
        n_tokens += len(batch["ids"].flatten())
    yield pa.concat_batches(pending)


def _build_piece_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_offsets = np.union1d(doc_offsets, splits)
    starts = piece_offsets[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(offsets, starts, side="right") - 1
        for offsets in (doc_offsets, splits)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - splits[sequence_idx],
            "ids": to_list_array(ids, piece_offsets),
        }
    )


@lru_cache(maxsize=1)
def _sentence_end_mask(encoder: Encoder) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens that end a sentence."""
    mask = np.zeros(encoder.n_ids, bool)
    mask[
        [
            token_id
            for token, token_id in encoder.tokenizer.get_vocab().items()
            if _SENTENCE_END_PATTERN.search(token)
        ]
    ] = True
    return mask
