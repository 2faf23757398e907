"""Test ML jobs against held-out posts, closed-form optima and synthetic corpora with known structure."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtone.functions.sentiment import SCORE_COLUMNS, majority_vote, to_sentiment
from crowdtone.learning.classifiers import fit_text_classifier
from crowdtone.learning.similarity import find_nearest_terms, propose_scores
from crowdtone.operators.scoring import Vocabulary
from crowdtone.operators.shaping import create_local_df
from crowdtone.plans.corpus import Corpus
from crowdtone.sources.table import Table
from tests.support import collect_records, rows


@pytest.fixture(scope="module")
def data(sample_data):
    return str(sample_data / "sf0.01")


def make_labels(sentiments):
    return [
        {"label_id": n, "post_id": n, "annotator_id": 1, "sentiment": label}
        for n, label in sentiments.items()
    ]


def generate_words(prefix, count):
    return [
        prefix + "".join(chr(ord("a") + int(digit)) for digit in str(n))
        for n in range(count)
    ]


def compute_accuracy(predictions, prediction_col):
    return sum(row[prediction_col] == row["gold"] for row in predictions) / len(
        predictions
    )


def test_classifier_retains_all_terms_in_large_vocabulary(spark):
    text_expr = "array_join(transform(sequence(0, 299), n -> concat('w', 300 * id + n)), ' ') AS text"
    model = fit_text_classifier(
        spark.range(1000).selectExpr(
            text_expr, "IF(id < 500, 'positive', 'negative') AS gold"
        )
    )
    words_df = spark.range(300_000).selectExpr("concat('w', id) AS text")
    hashes = {
        term
        for (term,) in rows(model.stages[0].transform(words_df).selectExpr("terms[0]"))
    }
    assert hashes <= set(model.stages[1].vocabulary)


def test_find_nearest_terms_is_exact_across_blocks(spark):
    vectors = np.random.default_rng(0).normal(size=(340, 4))
    embeddings = [(f"w{n:03d}", vector.tolist()) for n, vector in enumerate(vectors)]
    terms_df, words_df = (
        create_local_df(spark, subset, "term string, vector array<double>")
        for subset in (embeddings[:40], embeddings[40:])
    )
    top_indices = np.argsort(vectors[40:] @ vectors[:40].T)[:, -3:]
    expected = sorted(
        (f"w{40 + word_idx:03d}", f"w{term_idx:03d}")
        for word_idx, neighbours in enumerate(top_indices)
        for term_idx in neighbours
    )
    assert (
        rows(
            find_nearest_terms(words_df.coalesce(1), terms_df, 3, terms_per_block=15),
            "term",
            "neighbour",
        )
        == expected
    )


def test_confident_proposals_predict_polarity_of_held_out_terms(spark, sample_data):
    corpus = Corpus(spark, str(sample_data / "sf0.1"))
    is_held_out = F.xxhash64("term") % 5 == 0
    train_vocabulary = Vocabulary.of_lexicons(
        corpus.lexicons().filter(~is_held_out), corpus.stopwords
    )
    proposals_df = propose_scores(corpus.accepted, train_vocabulary)
    gold_df = corpus.vocabulary.terms.select(
        "term", to_sentiment(majority_vote(SCORE_COLUMNS)).alias("gold")
    )
    predictions = collect_records(
        proposals_df.filter("is_confident").join(
            gold_df.filter("gold <> 'neutral'"), "term"
        )
    )
    assert len(predictions) >= 30 and compute_accuracy(predictions, "sentiment") >= 0.85
