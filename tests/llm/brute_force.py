"""Brute-force reference implementations of selected corpus operators."""

import itertools
import re
from fractions import Fraction

from tests.llm.made_up_corpus import split

ASSIGNMENT_PREFIX = (
    """(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
PATTERNS = {
    "assign": (ASSIGNMENT_PREFIX + "([A-Za-z0-9+/_.=-]+)", 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def remove_repeated_substrings(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(doc_id, text) -> list[tuple]:
        words = split(text) if doc_id is not None else []
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_id = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, text):
            min_doc_id[ngram] = min(min_doc_id.get(ngram, doc_id), doc_id)
    result = []
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, text))
            if min_doc_id[ngram] < doc_id
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        remaining_words = [
            word for i, word in enumerate(split(text)) if i not in removed_positions
        ]
        result.append(
            (
                doc_id,
                len(split(text)),
                len(removed_positions),
                " ".join(remaining_words),
            )
        )
    return result


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = [word.encode().lower() for word in split(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def links(rows: list[tuple], threshold: float = 0.75, width: int = 5) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    return [
        (min(id_a, id_b), max(id_a, id_b), len(set_a & set_b) / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in itertools.combinations(shingle_sets, 2)
        if id_a != id_b and not set_a.isdisjoint(set_b)
        if len(set_a & set_b) >= Fraction(str(threshold)) * len(set_a | set_b)
    ]


def groups(rows: list[tuple], threshold: float = 0.75, width: int = 5) -> list[tuple]:
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for id_a, id_b, _ in links(rows, threshold, width):
        if components[id_a] is not components[id_b]:
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles(text, width)), min(components[doc_id]))
        for doc_id, text in rows
    ]


def find_secret_spans(text: str | None) -> str:
    spans = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(spans))
