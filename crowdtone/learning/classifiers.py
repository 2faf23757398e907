"""Sentiment classifiers trained on gold labels: one uses the text, the other the four lexicon scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    IndexToString,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.sentiment import SCORE_COLUMNS, SENTIMENTS
from crowdtone.functions.text import NEGATORS
from crowdtone.operators.evaluation import build_classification_report

# Labelled posts whose ID is divisible by this value are held out as the test set.
TEST_SPLIT_MODULUS = 5

# Number of buckets for feature hashing, which bounds the model size without dropping any words.
NUM_TEXT_FEATURES = 1 << 20


def assign_split() -> Column:
    """Assign each post to the ``unlabelled``, ``test`` or ``train`` split."""
    is_test = F.col("post_id") % TEST_SPLIT_MODULUS == 0
    return (
        F.when(F.col("gold").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )


def fit_text_classifier(
    train_df: DataFrame, n_features: int = NUM_TEXT_FEATURES
) -> PipelineModel | None:
    """Fit Naive Bayes on the words and emoji in ``text``. A word after a negator becomes a separate feature.

    Links and mentions are removed. A constant feature is added to every text so that no feature vector is empty.
    """
    cleaned_sql = r"regexp_replace(lower(text), r'(^|\s)(http|t\.|@)\S*', ' ')"
    negation_marked_sql = rf"regexp_replace({cleaned_sql}, r'(\b({'|'.join(NEGATORS)})|n\x27t)\s+', ' not_')"
    terms_sql = rf"array_append(regexp_extract_all({negation_marked_sql}, r'[\p{{L}}\p{{N}}_]+|\p{{So}}', 0), '')"
    hashed_terms_sql = (
        f"transform({terms_sql}, term -> string(pmod(xxhash64(term), {n_features})))"
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {hashed_terms_sql} AS terms FROM __THIS__"
        ),
        # Use only observed hashes as features. Smoothing over unused ones would favour the class with the most words.
        CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=n_features, binary=True
        ),
        NaiveBayes(),
    ]
    return _fit_pipeline(train_df.select("text", "gold"), stages)


def fit_vote_classifier(train_df: DataFrame) -> PipelineModel | None:
    """Fit logistic regression on each score's sign, its asinh transform and the absolute values of both.

    The asinh transform keeps very long posts from dominating. Absolute values let the neutral class win near zero.
    """
    templates = {
        "sign": "sign({})",
        "value": "asinh({})",
        "fired": "abs(sign({}))",
        "size": "abs(asinh({}))",
    }
    features = {
        f"{score}_{name}": template.format(score)
        for score in SCORE_COLUMNS
        for name, template in templates.items()
    }
    features_sql = ", ".join(f"{expr} AS {name}" for name, expr in features.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.001, maxIter=50, tol=1e-4),
    ]
    return _fit_pipeline(train_df.select(*SCORE_COLUMNS, "gold"), stages)


def predict(
    model: PipelineModel | None, posts: DataFrame, fallback: Column
) -> DataFrame:
    """Add ``predicted`` and its probability as ``confidence``. Without a model, they default to ``fallback`` and 0."""
    if model is None:
        return posts.withColumns({"predicted": fallback, "confidence": F.lit(0.0)})
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return model.transform(posts).select(*posts.columns, "predicted", confidence)


def accuracy_report(
    predictions: DataFrame, prediction_cols: Sequence[str]
) -> DataFrame:
    """Run ``build_classification_report`` on the prediction columns and add each one's overall ``accuracy``."""
    method_window = Window.partitionBy("method")
    accuracy = F.try_divide(
        F.sum("n_correct").over(method_window), F.sum("n_gold").over(method_window)
    )
    return build_classification_report(
        predictions, {name: F.col(name) for name in prediction_cols}
    ).withColumn("accuracy", accuracy)


def _fit_pipeline(train_df: DataFrame, stages: list) -> PipelineModel | None:
    """Fit ``stages`` to predict ``gold``. Return ``None`` if the training set is empty."""
    observed_labels = {row.gold for row in train_df.select("gold").distinct().collect()}
    classes = [name for name in SENTIMENTS if name in observed_labels]
    if not classes:
        return None
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=classes
    )
    indexed_df = train_df.withColumn(
        "label", F.array_position(F.lit(classes), F.col("gold")) - 1
    )
    return Pipeline(stages=[*stages, label_decoder]).fit(indexed_df)
