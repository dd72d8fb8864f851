"""Tests for secret scanning against Python's regular expressions. All keys are synthetic."""

import base64
import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.made_up_corpus import documents, edge_case_rows, prose
from tests.support import assert_rows, physical_plan
from zonescout.llm.randomness import RandomnessModel, generate_labelled_samples
from zonescout.llm.secret_scan import SecretScanner, format_spans


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    """Fit a scanner on a corpus contaminated with keys, which it must not learn as normal text."""
    rng = random.Random(11)
    texts_with_keys = [
        f"{prose(rng, 20)} {base64.b64encode(rng.randbytes(24)).decode()}"
        for _ in range(300)
    ]
    docs = documents(spark, [*enumerate(texts_with_keys), *edge_case_rows()])
    return SecretScanner(RandomnessModel.fit(generate_labelled_samples(docs)))


def flagged_fraction(spark, scanner, tokens: list[str]) -> float:
    docs = documents(spark, [(0, f"é😀 {token}.") for token in tokens])
    return docs.filter(F.size(scanner.spans("text")) > 0).count() / len(tokens)


def test_pattern_spans_match_brute_force(spark, scanner):
    rng = random.Random(12)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "apikey",
        "toKen",
        "ſecret",
        *"\"' :=😀é\n",
        "  ",
        "abc",
    ]
    fragments += ["token=", "AKIA", "0123456789ab", "ABCDEFGH", "x/y.z-"]
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(400)
    ] + edge_case_rows()
    rows += [
        (-1, "😀 secret=abcdef " * 1_000),
        (-2, f"{prose(rng, 20_000)} {'a1' * 12}"),
    ]
    pattern_spans = F.filter(
        scanner.spans("text"), lambda span: span["kind"] != "random"
    )
    actual = documents(spark, rows).select("doc_id", format_spans(pattern_spans))
    assert_rows(
        actual, [(doc_id, brute_force.find_secret_spans(text)) for doc_id, text in rows]
    )
    assert not any(
        node in physical_plan(actual) for node in ("Exchange", "Python", "Arrow")
    )


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + string.digits, string.ascii_lowercase + string.digits],
)
def test_detects_random_tokens_without_pattern_match(spark, scanner, alphabet):
    rng = random.Random(13)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(100)]
    keys += [f"key_{key}" for key in keys]
    keys += [base64.urlsafe_b64encode(rng.randbytes(18)).decode() for _ in range(100)]
    assert flagged_fraction(spark, scanner, keys) >= 0.97


def test_ordinary_identifiers_are_not_flagged(spark, scanner):
    identifiers = """
        internationalization getElementsByTagName AbstractSingletonProxyFactoryBean
        MAXIMUM_RETRY_ATTEMPTS usr/local/share/fonts state-of-the-art-results 4111111111111111
        2025-01-31/quarterly_report_v2 kalomitarunesopikalomi --------------------
        XMLHttpRequestUpload test_empty_input_gives_zero counterrevolutionaries
    """
    assert (
        flagged_fraction(spark, scanner, [*identifiers.split(), "+" + "-" * 70 + "+"])
        == 0
    )


def test_randomness_model_learns_from_labelled_samples(spark):
    rows = [
        ("abababab", True, "a"),
        ("aabbaabb", False, "b"),
        (None, True, "a"),
        ("x", None, None),
    ]
    samples = spark.createDataFrame(
        rows, "token string, is_random boolean, family string"
    )
    evidence = RandomnessModel.fit(samples).evidence
    untrained_evidence = RandomnessModel.fit(samples.limit(0)).evidence(F.lit("abab"))
    signs = [
        F.sign(evidence(F.lit(token))).alias(token)
        for token in ("babab", "bbbaaa", "a")
    ]
    assert_rows(
        spark.range(1).select(*signs, untrained_evidence), [(1.0, -1.0, 0.0, 0.0)]
    )


def test_masking_replaces_only_detected_spans(spark, scanner):
    cases = {
        f"😀 token = '{'0f' * 20}' and AKIA{'Q7' * 8}": "😀 [SECRET]' and [SECRET]",
        "q8Zr2LxV0bN7tKp4Wm9YcE3u, said the note": "[SECRET], said the note",
        "token = short, nothing else": "token = short, nothing else",
        "": "",
        None: None,
    }
    docs = documents(spark, list(enumerate(cases)))
    assert_rows(
        docs.select("doc_id", scanner.masked("text")), list(enumerate(cases.values()))
    )
    spans = docs.filter("doc_id < 2").select(
        "doc_id", format_spans(scanner.spans("text"))
    )
    assert_rows(spans, [(0, "assign:2:51,hex:11:51,access:57:77"), (1, "random:0:24")])


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    scanner = SecretScanner(RandomnessModel.fit(generate_labelled_samples(docs)))
    assert not docs.select(scanner.spans("text")).collect()
