"""Finding and masking secrets in texts, as column expressions.

Patterns find the secrets that announce themselves. Markov models (``randomness``) add the long
tokens that look random though no pattern knows their shape. Nothing is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName, as_column, record
from zonescout.llm.expressions import bind_once, empty_if_null
from zonescout.llm.randomness import TOKEN_CHARACTER, RandomnessModel

# Spans with the same start are listed in this order.
SECRET_KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT_PATTERN = """(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"

MASK = "[SECRET]"

_SCAN_GROUP_SIZE = 256


@dataclass(frozen=True)
class SecretScanner:
    """A token of ``least_length`` characters or more is random with ``least_bits`` of evidence."""

    model: RandomnessModel
    least_length: int = 16
    least_bits: float = 16.0

    def spans(self, text: ColumnOrName) -> Column:
        """An array of ``(kind, start, end)`` in code points, end exclusive, ordered by start.

        Each kind's matches are leftmost and do not overlap; those of different kinds may. An
        assignment's span includes its name. A random token is listed unless a pattern's span holds
        all of it. A null text has no spans.
        """
        text = empty_if_null(text)

        def is_long_value(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
                >= MIN_ASSIGNED_LENGTH
            )

        def is_random(match: Column) -> Column:
            return self.model.evidence(match) >= self.least_bits

        found = F.concat(
            _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, is_long_value),
            _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
            _find_match_spans(text, "hex", HEX_PATTERN),
            _find_match_spans(
                text, "random", f"{TOKEN_CHARACTER}{{{self.least_length},}}", is_random
            ),
        )
        kinds = F.lit(list(SECRET_KINDS))
        return F.transform(
            bind_once(F.sort_array(found), _drop_covered_tokens),
            lambda span: record(
                kind=kinds[span["kind"]], start=span["start"], end=span["end"]
            ),
        )

    def masked(self, text: ColumnOrName, mask: str = MASK) -> Column:
        """The text with ``mask`` in place of each stretch that spans cover; null stays null."""
        text = as_column(text)

        def rewritten(spans: Column) -> Column:
            pieces = bind_once(
                F.split(text, ""),
                lambda characters: _extract_unmasked_segments(characters, spans),
            )
            return F.when(F.size(spans) > 0, F.array_join(pieces, mask)).otherwise(text)

        return bind_once(self.spans(text), rewritten)


def format_spans(spans: ColumnOrName) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] | None = None,
) -> Column:
    """``(start, kind, end)`` of the accepted matches.

    SQL does not say where matches lie, but that follows from their lengths and those of the gaps
    between them. Gaps are sought only in the few texts that have an accepted match.
    """

    def located(matches: Column, accepted: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(gaps, matches, lambda g, m: F.length(g) + F.length(m))
        )

        def span(end: Column, i: Column) -> Column:
            start = end - F.length(matches[i])
            return F.when(
                accepted[i],
                record(start=start, kind=F.lit(SECRET_KINDS.index(kind)), end=end),
            )

        spans = F.array_compact(F.transform(ends, span))
        return F.when(F.array_contains(accepted, True), spans).otherwise(F.array())

    def judged(matches: Column) -> Column:
        verdicts = F.transform(matches, accept or (lambda _: F.lit(True)))
        return bind_once(verdicts, lambda accepted: located(matches, accepted))

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), judged)


def _drop_covered_tokens(spans: Column) -> Column:
    """Drop the random tokens that end no later than a span which comes before them."""

    def kept(reach: Column) -> Column:
        def is_new(span: Column, i: Column) -> Column:
            return (
                (span["kind"] != SECRET_KINDS.index("random"))
                | (i == 0)
                | (span["end"] > reach[i - 1])
            )

        return F.filter(spans, is_new)

    return bind_once(_prefix_scan(spans["end"], F.greatest), kept)


def _extract_unmasked_segments(characters: Column, spans: Column) -> Column:
    """The text before the first span, between spans that do not touch, and after the last."""

    def between(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(characters, start + 1, end - start), "")

    def after(end: Column, i: Column) -> Column:
        following = spans[i + 1]["start"]
        is_last = i == F.size(spans) - 1
        return F.when(is_last, between(end, F.size(characters))).when(
            following > end, between(end, following)
        )

    gaps = F.array_compact(F.transform(_prefix_scan(spans["end"], F.greatest), after))
    return F.array_prepend(gaps, between(F.lit(0), spans[0]["start"]))


def _prefix_sums(numbers: Column) -> Column:
    return _prefix_scan(numbers, lambda so_far, number: so_far + number)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """The running sum or maximum of non-negative integers.

    Appending to an array copies it, so this goes group by group, and stays fast for a text with
    a hundred thousand matches.
    """

    def from_zero(some: Column) -> Column:
        def append(results: Column, number: Column) -> Column:
            return F.array_append(results, combine(F.element_at(results, -1), number))

        return F.aggregate(some, F.array(F.lit(0)).cast("array<int>"), append)

    def within_groups(known: Column) -> Column:
        def group(start: Column) -> Column:
            return F.slice(
                from_zero(F.slice(known, start, _SCAN_GROUP_SIZE)), 2, _SCAN_GROUP_SIZE
            )

        last = F.greatest(F.size(known), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last, F.lit(_SCAN_GROUP_SIZE)), group)

    def across_groups(groups: Column) -> Column:
        def carried(before: Column) -> Column:
            return F.transform(
                groups, lambda g, i: F.transform(g, lambda n: combine(before[i], n))
            )

        totals = F.transform(groups, lambda group: F.try_element_at(group, F.lit(-1)))
        return F.flatten(bind_once(from_zero(totals), carried))

    return bind_once(bind_once(numbers, within_groups), across_groups)
