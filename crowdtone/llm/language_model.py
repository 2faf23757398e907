"""Train a causal self-attention language model on a full corpus and score documents with it.

The model uses a class-based softmax: a subword's probability is the probability of its frequency class,
predicted from the context, times its probability within that class, estimated from corpus counts. This gives
a normalized distribution over the whole vocabulary at a small fraction of the cost of a full softmax.

Training runs for one epoch, split into a few rounds of parameter averaging. In each round, every task updates
the current weights on its own partition, and the results are averaged, weighted by token count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtone.llm.attention import (
    Adam,
    ModelConfig,
    Weights,
    predict_class_probabilities,
    compute_gradients,
    init_weights,
    windows,
)
from crowdtone.llm.batches import (
    Batches,
    lengths_to_offsets,
    iter_chunks,
    map_batches,
    to_list_array,
    to_matrix,
)
from crowdtone.llm.documents import join_on_document, select_texts
from crowdtone.llm.subwords import SharedTokenizer
from crowdtone.llm.word_baseline import count_words, score_words
from crowdtone.operators.staging import stage_to_parquet

# (learning rate, start percent, end percent) of the documents for each round. Early rounds are short, so
# the tasks share a good starting point before their weights diverge.
_TRAINING_SCHEDULE = ((0.03, 0, 10), (0.015, 10, 45), (0.005, 45, 100))
_WEIGHTS_PER_SHARD = 1024
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Network weights plus each subword id's embedding index, class and log10 probability within that class.

    The last id is the end-of-text token, which is also the context for the first token of the next text.
    """

    shape: ModelConfig
    weights: Weights
    embedding_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    @staticmethod
    def untrained(counts: np.ndarray, config: ModelConfig) -> LanguageModel:
        """Initialize a unigram model from subword counts, with add-one smoothing."""
        unigram_probs = (counts + 1) / (counts + 1).sum()
        ids_by_frequency = np.argsort(-unigram_probs, kind="stable")
        rank = np.argsort(ids_by_frequency)
        # Rare subwords share the last eighth of the embeddings.
        n_shared = max(1, config.n_embeddings // 8)
        n_dedicated = config.n_embeddings - n_shared
        embedding_ids = np.where(
            rank < n_dedicated, rank, n_dedicated + rank % n_shared
        )
        class_ids = _assign_frequency_classes(
            unigram_probs[ids_by_frequency], config.n_classes
        )[rank]
        class_probs = np.bincount(class_ids, unigram_probs)
        in_class_log_probs = np.log10(unigram_probs / class_probs[class_ids])
        return LanguageModel(
            config,
            init_weights(config, class_probs),
            embedding_ids,
            class_ids,
            in_class_log_probs,
        )

    def examples(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return inputs (previous token's embedding index) and targets (token class) for concatenated full texts."""
        return self.embedding_of[np.roll(ids, 1)], self.class_of[ids]

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given the preceding tokens in its window."""
        inputs, targets = self.examples(ids)
        log_probs = self.log_share[ids]
        batch_sizes = repeat(self.shape.windows_per_batch)
        for positions, target_mask in windows(
            offsets, self.shape.window, self.shape.overlap, batch_sizes
        ):
            probabilities = predict_class_probabilities(
                self.weights, inputs[positions], targets[positions]
            )
            log_probs[positions[target_mask]] += np.log10(probabilities[target_mask])
        return log_probs


def score_documents(
    docs: DataFrame,
    tokenizer: str,
    held_out: Column,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Train on the rows where ``held_out``, a predicate on ``doc_id``, is false or null, then score all rows.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, n_subwords)``. ``score`` is
    the model's log10 probability of the full text, including the end-of-text token. The columns from
    ``n_tokens`` to ``base_score`` come from the word-level baseline.

    A null or empty text is encoded as just the end-of-text token. Duplicate rows and rows with a null id are
    trained on and scored like any other. With no training rows, the subword distribution is uniform. The
    weights, and therefore the scores, vary slightly with the input partitioning.
    """
    texts = select_texts(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "held_out": held_out.eqNullSafe(True)}
    )
    tokens, vocab_size = tokenize(texts, tokenizer)
    scores = score_tokens(
        tokens, train(tokens.filter("NOT held_out"), vocab_size, config)
    )
    counts = count_words(texts.filter("NOT held_out"))
    baseline = score_words(texts.drop("held_out"), counts).dropDuplicates(
        ["doc_id", "text_hash"]
    )
    train_tokens = F.lit(counts.n_tokens).cast("long").alias("train_tokens")
    return join_on_document(scores, baseline, "text_hash").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def tokenize(texts: DataFrame, tokenizer: str) -> tuple[DataFrame, int]:
    """Replace ``text`` with byte-packed subword ``ids``; return the staged DataFrame and the vocabulary size."""
    shared_tokenizer = SharedTokenizer(texts.sparkSession, tokenizer)
    vocab_size = shared_tokenizer.open().n_ids + 1

    def encode_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            ids, offsets = shared_tokenizer.open().encode(
                chunk["text"], end_id=vocab_size - 1
            )
            downcast_ids = ids.astype(_id_dtype(vocab_size))
            packed_ids = pa.array(
                [
                    downcast_ids[start:stop].tobytes()
                    for start, stop in pairwise(offsets)
                ],
                pa.binary(),
            )
            yield chunk.drop_columns("text").append_column("ids", packed_ids)

    return (
        stage_to_parquet(
            map_batches(
                texts,
                encode_batches,
                f"{texts.drop('text').schema.toDDL()}, ids binary",
            )
        ),
        vocab_size,
    )


def train(
    tokens: DataFrame, vocab_size: int, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Train a language model on all rows of the output of ``tokenize``."""
    model = LanguageModel.untrained(_count_subwords(tokens, vocab_size), config)
    hash_bucket = F.pmod(F.xxhash64(*tokens.columns), F.lit(100))
    for learning_rate, start, stop in _TRAINING_SCHEDULE:
        model = _train_round(
            model,
            tokens.filter(hash_bucket.between(start, stop - 1)).select("ids"),
            learning_rate,
        )
    return model


def score_tokens(tokens: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``ids`` in the output of ``tokenize`` with ``score`` (log10 probability) and ``n_subwords``."""
    broadcast_model = tokens.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "ids", _CHUNK_BYTES):
            ids, offsets = _unpack_ids(chunk, len(broadcast_model.value.class_of))
            scores = pa.array(
                np.add.reduceat(
                    broadcast_model.value.log_probabilities(ids, offsets), offsets[:-1]
                )
            )
            lengths = pa.array(np.diff(offsets))
            yield chunk.drop_columns("ids").append_column(
                "score", scores
            ).append_column("n_subwords", lengths)

    return map_batches(
        tokens,
        score_batches,
        f"{tokens.drop('ids').schema.toDDL()}, score double, n_subwords long",
    )


def _count_subwords(tokens: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            counts += np.bincount(
                _unpack_ids(chunk, vocab_size)[0], minlength=vocab_size
            )
        yield pa.record_batch({"id": np.arange(vocab_size), "count": counts}).filter(
            counts > 0
        )

    totals = (
        map_batches(tokens.select("ids"), count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), vocab_size)


def _train_round(
    model: LanguageModel, tokens: DataFrame, learning_rate: float
) -> LanguageModel:
    """Run one training round. Weights are averaged per shard on the executors, so only one model is collected."""
    broadcast_model = tokens.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Batches) -> Batches:
        config = broadcast_model.value.shape
        optimizer = Adam(broadcast_model.value.weights, learning_rate)
        n_tokens = 0
        # Ramp up the batch size, so a task with little data still takes enough optimizer steps.
        batch_sizes = chain(
            range(16, config.windows_per_batch, 2), repeat(config.windows_per_batch)
        )
        for chunk in iter_chunks(batches, "ids", _CHUNK_BYTES):
            ids, offsets = _unpack_ids(chunk, len(broadcast_model.value.class_of))
            inputs, targets = broadcast_model.value.examples(ids)
            for positions, target_mask in windows(
                offsets, config.window, 0, batch_sizes, shuffle=True
            ):
                optimizer.step(
                    compute_gradients(
                        optimizer.weights,
                        inputs[positions],
                        targets[positions],
                        target_mask,
                    )
                )
            n_tokens += len(ids)
        if n_tokens:
            flat_weights = np.concatenate(
                [values.ravel() for values in optimizer.weights.values()]
            )
            starts = np.arange(0, len(flat_weights), _WEIGHTS_PER_SHARD)
            shards = to_list_array(flat_weights, np.append(starts, len(flat_weights)))
            yield pa.record_batch(
                {
                    "start": starts,
                    "n_tokens": np.full(len(starts), n_tokens),
                    "values": shards,
                }
            )

    def average_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_tokens = 0.0, 0
        for batch in batches:
            weighted_sum += batch["n_tokens"].to_numpy() @ to_matrix(batch["values"])
            n_tokens += batch["n_tokens"].to_numpy().sum()
        yield pa.record_batch(
            {"start": [key[0].as_py()], "values": [weighted_sum / n_tokens]}
        )

    replicas = map_batches(
        tokens, train_partition, "start long, n_tokens long, values array<float>"
    )
    averaged = (
        replicas.groupBy("start")
        .applyInArrow(average_shard, "start long, values array<double>")
        .toArrow()
    )
    if not len(averaged):
        return model
    flat_weights = (
        pc.list_flatten(averaged.sort_by("start")["values"])
        .to_numpy()
        .astype(np.float32)
    )
    parts = np.split(
        flat_weights, np.cumsum([values.size for values in model.weights.values()])
    )
    weights = {
        name: part.reshape(old.shape)
        for (name, old), part in zip(model.weights.items(), parts)
    }
    return replace(model, weights=weights)


def _assign_frequency_classes(probs: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin descending probabilities into classes, giving each class an equal share of the remaining mass."""
    cdf = np.concatenate([[0], np.cumsum(probs)])
    starts = [0]
    for n_remaining in range(n_classes, 1, -1):
        used_mass = cdf[min(starts[-1], len(probs))]
        starts.append(
            max(
                starts[-1] + 1,
                np.searchsorted(cdf, used_mass + (1 - used_mass) / n_remaining, "right")
                - 1,
            )
        )
    return np.searchsorted(starts, np.arange(len(probs)), "right") - 1


def _id_dtype(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size - 1)


def _unpack_ids(
    chunk: pa.RecordBatch, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(chunk["ids"].to_pylist()), _id_dtype(vocab_size))
    return ids, lengths_to_offsets(
        pc.binary_length(chunk["ids"]).to_numpy() // ids.itemsize
    )
