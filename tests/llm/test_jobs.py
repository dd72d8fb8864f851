"""Tests for the corpus jobs and pipeline on sample and synthetic tables."""

import hashlib
import os
import random
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    documents,
    apply_random_edits,
    junk,
    edge_case_rows,
    prose,
)
from tests.support import (
    assert_rows,
    assert_same_rows,
    records,
    sample_data_dir,
    to_sorted_tuples,
)
from zonescout.concurrency import run_concurrently
from zonescout.llm import __main__ as command_line
from zonescout.llm import corpus, jobs
from zonescout.storage.datasets import OutputFolder
from zonescout.storage.scratch import materialize

OTHER_COLUMNS = "lang string", "source string", "n_chars long"


def sha256(content) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def write(spark, folder: Path, **rows_by_table: list[tuple]) -> str:
    for name, schema in corpus.SCHEMAS.items():
        df = spark.createDataFrame(rows_by_table.get(name, []), schema)
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> list[tuple]:
    return to_sorted_tuples(
        pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    )


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER_FILE}"
    )


def test_nearest_neighbours_meet_recall_target_on_sample(spark):
    folder = sample_data_dir("sf0.1")
    table = pq.read_table(f"{folder}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = set()
    for query in np.flatnonzero(ids % 20 == 0):
        ranked_ids = ids[np.argsort(-vectors @ vectors[query])]
        expected |= {
            (ids[query], vec_id) for vec_id in ranked_ids[ranked_ids != ids[query]][:20]
        }
    actual = set(
        to_sorted_tuples(
            jobs.nearest_neighbours(spark, folder).select("query_id", "vec_id")
        )
    )
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.95 * len(expected)


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.9)],
)
def test_held_out_recall_per_class_on_sample(spark, job, label, least):
    folder = sample_data_dir("sf0.1")
    labels_df = corpus.read(spark, folder, "labels")
    predictions = job(spark, folder).filter("held_out").join(labels_df, "doc_id")
    is_correct = (F.col("predicted") == F.col(label)).cast("int")
    (_, negative_recall), (_, positive_recall) = to_sorted_tuples(
        predictions.groupBy(label).agg(F.avg(is_correct))
    )
    assert min(negative_recall, positive_recall) >= least


def test_held_out_labels_and_languages_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(25)
    docs = [
        (n, prose(rng, 30, ["aa", "bb"][n % 2]), ["aa", "bb"][n % 2], "s", 0)
        for n in range(60)
    ]
    baseline_dir = write(
        spark,
        tmp_path / "a",
        documents=docs,
        labels=[(n, n % 2, n % 2) for n in range(60)],
    )
    holdout_folds = {
        "quality": jobs.QUALITY_FOLD,
        "toxic": jobs.TOXICITY_FOLD,
        "lang": jobs.LANGUAGE_FOLD,
    }
    for name in ("documents", "labels"):
        df = corpus.read(spark, baseline_dir, name)
        masked_columns = {
            c: F.when(~holdout_folds[c].holds(), F.col(c))
            for c in df.columns
            if c in holdout_folds
        }
        df.withColumns(masked_columns).write.parquet(f"{tmp_path}/b/{name}.parquet")
    for job in (jobs.quality_scores, jobs.toxicity_scores, jobs.language_id):
        results = run_concurrently(
            spark,
            partial(job, spark, baseline_dir),
            partial(job, spark, f"{tmp_path}/b"),
        )
        assert_same_rows(*results)


def test_language_id_held_out_accuracy_on_sample(spark, folder):
    predictions = jobs.language_id(spark, folder).join(
        corpus.read(spark, folder, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        >= 0.98
    )


def test_bpe_tokens_match_library_on_sample(spark, folder, texts, library):
    encodings = library.encode_batch(
        [text for _, text in texts], add_special_tokens=False
    )
    expected = [
        (doc_id, len(encoding.ids), sha256(np.array(encoding.ids, "<u4")), sha256(text))
        for (doc_id, text), encoding in zip(texts, encodings, strict=True)
    ]
    assert_rows(jobs.bpe_tokens(spark, folder), expected)


def test_substring_dedup_matches_brute_force_on_sample(spark, folder, texts):
    expected = [
        (*fields, sha256(text))
        for *fields, text in brute_force.remove_repeated_substrings(texts, 13)
    ]
    assert_rows(jobs.substring_dedup(spark, folder), expected)


def test_jaccard_join_matches_brute_force_on_sample(spark, folder, texts):
    assert_rows(jobs.jaccard_join(spark, folder), brute_force.groups(texts))


def test_secret_spans_match_brute_force_on_sample(spark, folder, texts):
    doc_spans = [
        (doc_id, brute_force.find_secret_spans(text)) for doc_id, text in texts
    ]
    expected = [
        (n, *map(spans.count, brute_force.PATTERNS), sha256(spans), spans)
        for n, spans in doc_spans
    ]
    assert_rows(jobs.secret_spans(spark, folder), expected)


def test_source_mix_preserves_total_word_count_on_sample(spark, folder):
    sampled_words, corpus_words = (
        jobs.source_mix(spark, folder).selectExpr("sum(taken)", "sum(size)").first()
    )
    assert sampled_words == pytest.approx(corpus_words, rel=0.02)


def test_cli_publishes_job_output(spark, folder, texts, tmp_path):
    dir_args = ["--input-dir", folder, "--output-dir", str(tmp_path)]
    command_line.main(["document_fingerprints", *dir_args])
    published = OutputFolder(spark, tmp_path)["document_fingerprints"].read()
    assert published.filter("size(fingerprint) > 0").count() == len(texts)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, library):
    rng = random.Random(26)
    clean_docs = {n: prose(rng, 100) for n in range(80)}
    bad_docs = {n: junk(rng, 60) for n in range(100, 140)}
    bad_docs |= {200: clean_docs[0], 201: apply_random_edits(rng, clean_docs[1], 1)}
    # The password is a dummy value.
    leading_text = prose(rng, 50)
    rows = [
        *(clean_docs | bad_docs).items(),
        (300, f"{leading_text} password=hunter22"),
    ]
    rows = [(doc_id, text, "aa", "ab"[doc_id % 2], len(text)) for doc_id, text in rows]
    label_rows = [(n, int(n < 100), 0) for n in range(140)]
    folder = write(spark, tmp_path, documents=rows, labels=label_rows)

    stage_dfs = [corpus.read(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    _, filtered, deduplicated, masked, mixed, encoded = stage_dfs
    assert_rows(filtered.select("doc_id"), [(n,) for n in [*clean_docs, 200, 201, 300]])
    assert_rows(deduplicated.select("doc_id"), [(n,) for n in [*clean_docs, 300]])
    assert_rows(
        masked,
        [
            *rows[:80],
            (300, f"{leading_text} [SECRET]", "aa", "a", len(leading_text) + 9),
        ],
    )
    assert mixed.filter("source = 'a'").count() == pytest.approx(81 * 5 / 7, abs=1.5)
    decoded = [(row["doc_id"], library.decode(row["ids"])) for row in records(encoded)]
    assert_rows(mixed.select("doc_id", "text"), decoded)


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    folder = write(spark, tmp_path)
    docs = documents(
        spark, [(*row, None, None, None) for row in edge_case_rows()], *OTHER_COLUMNS
    )
    stages = (
        partial(stage, spark, docs, folder) for _, stage in corpus_pipeline.STAGES
    )
    *document_dfs, encoded = map(materialize, run_concurrently(spark, *stages))
    assert all(result.dtypes == docs.dtypes for result in document_dfs)
    assert [result.count() for result in [*document_dfs, encoded]] == [
        13,
        12,
        13,
        13,
        13,
    ]


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write(spark, tmp_path)).collect()
