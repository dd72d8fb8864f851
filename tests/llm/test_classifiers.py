"""Tests for the quality and toxicity classifiers, including accuracy on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up_corpus import (
    documents,
    junk,
    labels,
    edge_case_rows,
    prose,
    words,
)
from tests.support import assert_rows, to_sorted_tuples
from zonescout.llm import quality
from zonescout.llm.arrays import ByteChunks
from zonescout.llm.quality import NetworkWeights, QualityClassifier
from zonescout.llm.sampling import sample_ids
from zonescout.llm.toxicity import ToxicityClassifier

# Synthetic words that stand in for real insults.
INSULTS = ["grozzle", "snarfy", "blugwort", "drixel", "fumpkin", "zwobby"]


def insulting(rng: random.Random, count: int) -> str:
    tokens = words(rng, count) + rng.choices(INSULTS, k=2 + count // 60)
    return " ".join(rng.sample(tokens, len(tokens)))


def examples(
    seed: int, count: int, make_negative, make_positive
) -> tuple[list[tuple], dict[int, int]]:
    rng = random.Random(seed)
    label_by_id = {n: int(n % 4 == 0) for n in range(count)}
    rows = [
        (n, (make_positive if label else make_negative)(rng, rng.randrange(8, 200)))
        for n, label in label_by_id.items()
    ]
    return rows, label_by_id


def scores(spark, classifier, texts: list[str | None]) -> np.ndarray:
    scored = documents(spark, list(enumerate(texts))).withColumn(
        "score", classifier.score("text")
    )
    return scored.toArrow().sort_by("doc_id")["score"].to_numpy()


def fit_classifier(spark, classifier_cls, make_negative, make_positive, **options):
    rows, label_by_id = examples(20, 400, make_negative, make_positive)
    edge_case_labels = {9_000: 0, 9_001: None, 9_002: 7, 9_100: 0, 123_456: 1, None: 1}
    return classifier_cls.fit(
        documents(spark, rows + edge_case_rows()),
        labels(spark, label_by_id | edge_case_labels),
        **options,
    )


@pytest.fixture(scope="module")
def for_quality(spark) -> QualityClassifier:
    return fit_classifier(spark, QualityClassifier, junk, prose, updates=150)


@pytest.fixture(scope="module")
def for_toxicity(spark) -> ToxicityClassifier:
    return fit_classifier(spark, ToxicityClassifier, prose, insulting)


@pytest.mark.parametrize(
    ("classifier", "makers"),
    [("for_quality", (junk, prose)), ("for_toxicity", (prose, insulting))],
)
def test_held_out_accuracy(spark, request, classifier, makers):
    rows, label_by_id = examples(21, 300, *makers)
    probabilities = scores(
        spark, request.getfixturevalue(classifier), [text for _, text in rows]
    )
    assert np.mean((probabilities >= 0.3) == list(label_by_id.values())) >= 0.98


@pytest.mark.parametrize("classifier", ["for_quality", "for_toxicity"])
def test_edge_case_scores_are_valid_and_independent_of_row_order(
    spark, request, classifier
):
    texts = [text for _, text in edge_case_rows()]
    classifier = request.getfixturevalue(classifier)
    probabilities = scores(spark, classifier, texts)
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    assert probabilities[0] == probabilities[1]
    assert (scores(spark, classifier, texts[::-1])[::-1] == probabilities).all()


def test_quality_score_uses_entire_long_text(spark, for_quality):
    rng = random.Random(22)
    texts = [
        f"{prose(rng, 2_000)} {junk(rng, 9_000)}",
        f"{junk(rng, 2_000)} {prose(rng, 9_000)}",
    ]
    mostly_junk, mostly_prose = scores(spark, for_quality, texts)
    assert mostly_junk < 0.3 < mostly_prose


def test_detects_uppercase_insults_at_end_of_text(spark, for_toxicity):
    clean_text = prose(random.Random(23), 5_000)
    clean_score, toxic_score = scores(
        spark, for_toxicity, [clean_text, f"{clean_text} {'!! '.join(INSULTS).upper()}"]
    )
    assert clean_score < 0.3 < toxic_score


def test_fit_precomputes_scores_for_all_input_documents(spark, for_toxicity):
    docs = documents(spark, examples(20, 400, prose, insulting)[0] + edge_case_rows())
    assert_rows(
        for_toxicity.scores,
        to_sorted_tuples(docs.select("doc_id", for_toxicity.score("text"))),
    )


@pytest.mark.parametrize("kind", [QualityClassifier, ToxicityClassifier])
def test_fit_handles_empty_and_single_class_labels(spark, kind):
    assert scores(spark, kind.fit(documents(spark, []), labels(spark, {})), ["a"]) == [
        0.5
    ]
    docs = documents(spark, [(n, f"text {n}") for n in range(20)])
    assert (
        scores(spark, kind.fit(docs, labels(spark, dict.fromkeys(range(20), 0))), ["a"])
        < 0.1
    )


def test_gradients_match_finite_differences():
    np_rng = np.random.default_rng(0)
    rng = random.Random(24)
    network = NetworkWeights.initial(np_rng)
    network = NetworkWeights(
        *(np_rng.normal(0, 0.2, weights.shape) for weights in network)
    )
    texts = pa.array([prose(rng, 20), junk(rng, 9)])
    targets = np.array([1.0, 0.0])
    rows = ByteChunks(texts, quality.CHUNK_BYTES, quality.CHUNK_STRIDE).rows(
        slice(None)
    )[:, None]

    def compute_loss(weights: np.ndarray, step: np.ndarray) -> float:
        weights += step
        probabilities = network.probabilities(texts)
        weights -= step
        return -np.log(np.abs(1 - targets - probabilities)).mean()

    for weights, gradient in zip(
        network, network.gradients(rows, targets), strict=True
    ):
        step = 1e-4 * np.sign(gradient)
        loss_delta = (compute_loss(weights, step) - compute_loss(weights, -step)) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=0.02)


def test_sample_ids_caps_each_label_and_keeps_all_rare_ids(spark):
    labels_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id < 7, 'rare', 'common') AS label"
    )
    counts = sample_ids(labels_df.union(labels_df), 100).groupBy("label").count()
    assert_rows(counts, [("common", 100), ("rare", 7)])
    with pytest.raises(ValueError, match="different labels"):
        sample_ids(labels_df.withColumn("label", F.col("doc_id")), 100)
