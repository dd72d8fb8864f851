"""Jobs that run each corpus operator on a directory of tables, with production settings."""

import hashlib
import os
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescout.functions.columns import with_pushdown_barrier
from zonescout.llm import corpus, secret_scan, winnowing
from zonescout.llm.bpe import Codec, Tokenizer
from zonescout.llm.corpus import HoldoutFold
from zonescout.llm.forest import ForestSearch
from zonescout.llm.jaccard import JaccardJoin
from zonescout.llm.language import LanguageIdentifier
from zonescout.llm.mixing import Mixture
from zonescout.llm.quality import QualityClassifier
from zonescout.llm.randomness import RandomnessModel, generate_labelled_samples
from zonescout.llm.substrings import remove_duplicate_substrings
from zonescout.llm.toxicity import ToxicityClassifier
from zonescout.operators.skew import spread_if_few_files

QUALITY_FOLD = HoldoutFold(0, 5)
TOXICITY_FOLD = HoldoutFold(2, 4)
LANGUAGE_FOLD = HoldoutFold(2, 4)

# Scores at or above this threshold predict label 1.
PREDICTION_THRESHOLD = 0.3

TOKENIZER_FILE = "byte_bpe_50k.json"


def nearest_neighbours(
    spark: SparkSession, input_dir: str, count: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the nearest neighbours by inner product, querying every 20th id by default."""
    vectors = corpus.read(spark, input_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return ForestSearch().nearest(queries, vectors, count)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs, labels = (
        corpus.read(spark, input_dir, name) for name in ("documents", "labels")
    )
    score = quality_classifier(docs, labels).score("text")
    return _predict_holdout(spread_if_few_files(docs), QUALITY_FOLD, score)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    labels = _training_labels(
        corpus.read(spark, input_dir, "labels"), "toxic", TOXICITY_FOLD
    )
    classifier = ToxicityClassifier.fit(_read_documents(spark, input_dir), labels)
    return _predict_holdout(classifier.scores, TOXICITY_FOLD, F.col("score"))


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents outside the holdout fold."""
    train_docs = corpus.read(spark, input_dir, "documents").filter(
        ~LANGUAGE_FOLD.holds()
    )
    prediction = LanguageIdentifier.fit(train_docs).predict("text")
    return (
        _read_documents(spark, input_dir)
        .select(
            "doc_id", LANGUAGE_FOLD.holds().alias("held_out"), prediction.alias("found")
        )
        .select(
            "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
        )
    )


def bpe_tokens(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = _read_documents(spark, input_dir).select("doc_id", "text")
    return tokenize_documents(docs, tokenizer_dir, keep_ids=False)


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and summarize the remaining text."""
    deduplicated = remove_duplicate_substrings(
        corpus.read(spark, input_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's winnowing fingerprint, used to detect matching passages."""
    fingerprint = winnowing.fingerprint("text").alias("fingerprint")
    return _read_documents(spark, input_dir).select("doc_id", fingerprint)


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the secret spans in each document, and count the pattern matches by kind."""
    docs = _read_documents(spark, input_dir)
    scanned = docs.select(
        "doc_id",
        with_pushdown_barrier(fit_secret_scanner(docs).spans("text")).alias("found"),
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = ("assign", "access", "hex")
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(secret_scan.format_spans(filter_spans(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans("found").alias("spans"),
    )


def jaccard_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linked by a shingle Jaccard similarity of at least 0.75."""
    return JaccardJoin().groups(corpus.read(spark, input_dir, "documents"))


def near_copy_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's near-duplicates (shingle Jaccard similarity of at least 0.75)."""
    return JaccardJoin().link_counts(corpus.read(spark, input_dir, "documents"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the words to take from each document, with source weights cycling through 5, 2, 1."""
    return Mixture().plan(_read_documents(spark, input_dir))


def quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a classifier on the ``quality`` labels outside the holdout fold."""
    return QualityClassifier.fit(
        docs, _training_labels(labels, "quality", QUALITY_FOLD)
    )


def fit_secret_scanner(docs: DataFrame) -> secret_scan.SecretScanner:
    """Fit a secret scanner, using the tokens in ``docs`` as non-secret examples."""
    return secret_scan.SecretScanner(
        RandomnessModel.fit(generate_labelled_samples(docs))
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, token count, and digests of ids and decoded text.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable. Existing columns with the
    same names as the output columns are overwritten.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError("pass tokenizer_dir or set TOKENIZER_DIR")
    tokenizer = Tokenizer.load(docs.sparkSession, Path(resolved_dir) / TOKENIZER_FILE)
    schema = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    schema |= {"ids": "array<int>"} if keep_ids else {}

    def round_trip(codec: Codec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        fields = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": _sha256_digests(
                token_ids.values.to_numpy().astype("<u4") for token_ids in ids
            ),
            "decoded_sha256": _sha256_digests(
                text.as_buffer() for text in codec.decode(ids)
            ),
            "ids": ids,
        }
        return pa.StructArray.from_arrays(
            [fields[name] for name in schema], list(schema)
        )

    result = tokenizer.map_texts(
        round_trip, ", ".join(map(" ".join, schema.items())), "text"
    )
    encoded = docs.withColumn("text", result)
    return encoded.withColumns({name: F.col("text")[name] for name in schema}).drop(
        "text"
    )


def _sha256_digests(buffers: Iterable) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spread_if_few_files(corpus.read(spark, input_dir, "documents"))


def _training_labels(
    labels: DataFrame, label_col: str, holdout_fold: HoldoutFold
) -> DataFrame:
    return labels.filter(~holdout_fold.holds()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _predict_holdout(
    docs: DataFrame, holdout_fold: HoldoutFold, score: Column
) -> DataFrame:
    scored = docs.select(
        "doc_id", holdout_fold.holds().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= PREDICTION_THRESHOLD).cast("int")
    )
