"""Tests for the attention network's math, the unigram baseline against plain Python, and held-out model scores."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import repeat

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtone.llm import jobs
from crowdtone.llm.attention import (
    ModelConfig,
    predict_class_probabilities,
    compute_gradients,
    windows,
)
from crowdtone.llm.batches import lengths_to_offsets
from crowdtone.llm.documents import select_texts
from crowdtone.llm.language_model import LanguageModel, score_documents
from crowdtone.llm.word_baseline import count_words, score_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference,
    sort_rows,
)
from tests.support import rows

TINY_SHAPE = ModelConfig(window=6, overlap=2, width=4, n_classes=3, n_embeddings=8)


@pytest.fixture
def model():
    """Return a model with a ten-subword vocabulary and random double-precision weights."""
    rng = np.random.default_rng(0)
    untrained = LanguageModel.untrained(np.arange(10) ** 2, TINY_SHAPE)
    return replace(
        untrained,
        weights={
            name: rng.normal(size=weight.shape)
            for name, weight in untrained.weights.items()
        },
    )


def compute_baseline(train_texts, text):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(
        token for train_text in train_texts for token in tokenize(train_text)
    )
    score = sum(
        math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
        for token in tokenize(text)
    )
    return len(tokenize(text)), sum(token in counts for token in tokenize(text)), score


def assert_close(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-10
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    tokens = rng.integers(0, 8, (3, 6))
    classes = rng.integers(0, 3, (3, 6))
    target_mask = rng.random((3, 6)) < 0.7

    def compute_perturbed_loss(name, index, delta):
        weights = model.weights | {name: model.weights[name].copy()}
        weights[name][index] += delta
        return -np.log(
            predict_class_probabilities(weights, tokens, classes)[target_mask]
        ).mean()

    for name, gradients in compute_gradients(
        model.weights, tokens, classes, target_mask
    ).items():
        for index, gradient in np.ndenumerate(gradients):
            assert gradient == pytest.approx(
                (
                    compute_perturbed_loss(name, index, 1e-6)
                    - compute_perturbed_loss(name, index, -1e-6)
                )
                / 2e-6,
                abs=1e-7,
            )


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_windows_predict_each_token_once_and_respect_document_boundaries(overlap):
    offsets = lengths_to_offsets(np.arange(1, 30))
    batches = list(windows(offsets, 6, overlap, repeat(7)))
    assert np.concatenate(
        [positions[target_mask] for positions, target_mask in batches]
    ).tolist() == list(range(offsets[-1]))
    doc_indices = np.searchsorted(
        offsets, np.concatenate([batch.places for batch in batches]), "right"
    )
    assert (doc_indices == doc_indices[:, :1]).all()


@pytest.mark.parametrize("place", [0, 3, 5, 6, 10])
def test_token_probabilities_are_normalized_and_causal(model, place):
    ids = np.array([3, 1, 4, 1, 5, 2, 6, 5, 3, 5, 8, 9])
    variants = [np.where(np.arange(12) == place, token, ids) for token in range(10)]
    log_probs = np.array(
        [
            model.log_probabilities(variant, lengths_to_offsets([12]))
            for variant in variants
        ]
    )
    assert (10 ** log_probs[:, place]).sum() == pytest.approx(1)
    assert np.allclose(log_probs[:, :place], log_probs[0, :place]) and not np.allclose(
        log_probs[:, place + 1], log_probs[0, place + 1]
    )


def test_score_is_independent_of_preceding_document(model):
    first = [1, 2, 3, 9]
    second = [4, 5, 6, 7, 8, 0, 1, 9]
    batched_log_probs = model.log_probabilities(
        np.array(first + second), lengths_to_offsets([4, 8])
    )
    assert batched_log_probs[4:] == pytest.approx(
        model.log_probabilities(np.array(second), lengths_to_offsets([8]))
    )


def test_job_scores_all_edge_case_rows(spark, odd_data, word_tokenizer):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    train_texts = [text for doc_id, text in EDGE_CASE_ROWS if not is_held_out(doc_id)]
    scored = jobs.score_documents(spark, odd_data).toArrow()
    assert_close(
        rows(scored, "doc_id", "held_out", "n_tokens", "n_known", "base_score"),
        sort_rows(
            (doc_id, is_held_out(doc_id), *compute_baseline(train_texts, text))
            for doc_id, text in EDGE_CASE_ROWS
        ),
    )
    assert set(rows(scored, "train_tokens")) == {
        (sum(compute_baseline([], text)[0] for text in train_texts),)
    }
    expected_lengths = sort_rows(
        (doc_id, len(encode_with_reference(word_tokenizer, text)) + 1)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert rows(scored, "doc_id", "n_subwords") == expected_lengths
    assert all(-math.inf < score < 0 for (score,) in rows(scored, "score"))


@pytest.mark.parametrize("broadcast_bytes", [0, 3000])
def test_baseline_matches_reference_when_vocabulary_exceeds_broadcast_limit(
    odd_docs, broadcast_bytes
):
    texts = select_texts(odd_docs)
    train_texts = [
        text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None and doc_id < 34
    ]
    scored = score_words(
        texts, count_words(texts.filter("doc_id < 34")), broadcast_bytes
    )
    assert_close(
        rows(scored),
        sort_rows(
            (doc_id, *compute_baseline(train_texts, text))
            for doc_id, text in EDGE_CASE_ROWS
        ),
    )


def test_model_learns_context_beyond_previous_word(spark, word_tokenizer):
    """Train on a synthetic language in which the first word of a sentence determines the last."""
    rng = random.Random(0)
    colours = {"sky": "blue", "grass": "green", "blood": "red", "snow": "white"}

    def make_text(get_colour):
        return " ".join(
            f"{noun} is very {get_colour(noun)} ."
            for noun in rng.choices(list(colours), k=100)
        )

    texts = [
        make_text(lambda _: rng.choice(list(colours.values()))),
        *[make_text(colours.get) for _ in range(2500)],
    ]
    docs = documents(spark, list(enumerate(texts)))
    scored = score_documents(docs, word_tokenizer, F.col("doc_id") < 2).filter(
        "held_out"
    )
    (_, random_score, _), (_, valid_score, unigram_score) = rows(
        scored, "doc_id", "score", "base_score"
    )
    best_bigram_score = 200 * math.log10(1 / 4)
    assert (
        valid_score > 0.65 * best_bigram_score > unigram_score
        and random_score < 1.5 * valid_score
    )


def test_subword_distribution_is_uniform_without_training_rows(spark, word_tokenizer):
    scored = score_documents(
        documents(spark, [(1, "two words")]), word_tokenizer, F.lit(True)
    )
    assert rows(scored) == [
        (1, True, 3, 0, 0, 0, pytest.approx(-3 * math.log10(49_409)), 3)
    ]
