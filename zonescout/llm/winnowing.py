"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), as column expressions.

Every ``gram`` consecutive tokens get a Karp-Rabin rolling hash. Of every ``window`` consecutive
hashes the least is kept with its position, the rightmost if several tie. So two texts that share a
passage of ``gram + window - 1`` tokens are sure to share a mark inside it.

SQL has no running scan over an array, and growing one by an element at a time takes quadratic time.
The text is therefore laid out in lanes of ``window`` positions that all advance together: row
``j`` holds position ``j`` of every lane and follows from row ``j - 1``. A window is the end of one
lane plus the start of the next, so its minimum comes from two running minima. Nothing is shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName, as_column, record
from zonescout.llm.expressions import bind_once, empty_if_null

NGRAM_SIZE = 4
WINDOW_SIZE = 8

# Thai and Lao, Myanmar, Khmer, kana and Han: scripts that put no spaces between words.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF"

# What a token is: a word (in unspaced scripts, a character) or, at six times the cost, a character.
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."

# Sized so that a rolling step over token codes fits in 63 bits.
CODE_MASK = 2**21 - 1
HASH_BASE = 1_500_007
HASH_MODULUS = 2**41 - 21

# Long texts are worked through in pieces of so many windows, which bounds the arrays in memory.
CHUNK_SIZE = 50_000

# A mark is a hash followed by these bits, which count down along the piece. The least mark is
# thus the least hash, and among equal hashes the rightmost.
_POSITION_BITS = 21
_MAX_POSITION = 2**_POSITION_BITS - 1


def fingerprint(
    text: ColumnOrName,
    gram: int = NGRAM_SIZE,
    window: int = WINDOW_SIZE,
    token: str = WORD_PATTERN,
    piece: int = CHUNK_SIZE,
) -> Column:
    """The marks of a whole text as an array of ``(position, hash)``, by token position from 0.

    A text with fewer than ``window`` grams is one window, and one with fewer than ``gram`` tokens
    is one padded gram. A text without tokens, or null, has no marks. ``piece`` never changes the
    result.
    """
    guarantee = gram + window - 1
    if min(gram, window, piece) < 1 or piece + guarantee > _MAX_POSITION:
        raise ValueError(
            f"gram, window and piece must be positive and sum to under {_MAX_POSITION}"
        )

    def of_piece(tokens: Column, start: Column) -> Column:
        own = F.slice(tokens, start + 1, piece + guarantee - 1)
        codes = F.transform(own, lambda one: F.xxhash64(one).bitwiseAND(CODE_MASK))
        padded = F.concat(
            codes, F.array_repeat(F.lit(0).cast("long"), gram - F.size(tokens))
        )
        rows = bind_once(padded, lambda known: _rolling_hashes(known, gram, window))
        return F.transform(
            bind_once(rows, lambda known: _window_minima(known, window)),
            lambda mark: record(
                position=(start + _MAX_POSITION - mark.bitwiseAND(_MAX_POSITION)).cast(
                    "int"
                ),
                hash=F.shiftright(mark, _POSITION_BITS),
            ),
        )

    def of_text(tokens: Column) -> Column:
        last_window = F.greatest(F.size(tokens) - guarantee, F.lit(0))
        starts = F.sequence(F.lit(0), last_window, F.lit(piece))
        marks = F.sort_array(
            F.flatten(F.transform(starts, lambda start: of_piece(tokens, start)))
        )
        return F.when(
            F.size(tokens) > 0, bind_once(marks, _deduplicate_hashes)
        ).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(empty_if_null(text), F.lit(token), 0), of_text
    )


def jaccard_similarity(one: ColumnOrName, other: ColumnOrName) -> Column:
    """The share of two fingerprints' distinct hashes that both have; 1 if both are empty."""
    ours = as_column(one)["hash"]
    theirs = as_column(other)["hash"]
    shared = F.array_intersect(ours, theirs)
    either = F.array_union(ours, theirs)
    return F.coalesce(F.try_divide(F.size(shared), F.size(either)), F.lit(1.0))


def find_shared_hashes(one: ColumnOrName, other: ColumnOrName) -> Column:
    """The marks of ``one`` whose hash ``other`` has too: where its text repeats the other's."""

    def found_in(hashes: Column) -> Column:
        return F.filter(one, lambda mark: F.array_contains(hashes, mark["hash"]))

    return bind_once(
        F.array_intersect(as_column(one)["hash"], as_column(other)["hash"]), found_in
    )


def format_fingerprint(marks: ColumnOrName) -> Column:
    """A fingerprint as ``position:HASH`` entries, with hexadecimal hashes, joined by commas."""
    entries = F.transform(
        marks, lambda m: F.concat_ws(":", m["position"], F.hex(m["hash"]))
    )
    return F.array_join(entries, ",")


def _rolling_hashes(codes: Column, gram: int, window: int) -> Column:
    """The mark of every gram, as ``window`` rows across the lanes; null past the text's end."""
    # Multiplying by this takes a code point out of the hash again, ``gram`` steps after it entered.
    leaving = -pow(HASH_BASE, gram, HASH_MODULUS) % HASH_MODULUS

    def places(row: Column) -> Column:
        return F.sequence(row, F.size(codes) - gram + row, F.lit(window))

    def mark(total: Column, place: Column) -> Column:
        return F.shiftleft(total % HASH_MODULUS, _POSITION_BITS) + (
            _MAX_POSITION - place
        )

    def afresh(place: Column) -> Column:
        total = codes[place]
        for offset in range(1, gram):
            total = total % HASH_MODULUS * HASH_BASE + codes[place + offset]
        return mark(total, place)

    def rolled(before: Column, place: Column) -> Column:
        kept = (
            F.shiftright(before, _POSITION_BITS) * HASH_BASE
            + codes[place - 1] * leaving
        )
        return mark(kept + F.get(codes, place + (gram - 1)), place)

    return _scan(
        F.transform(places(F.lit(0)), afresh),
        F.slice(F.sequence(F.lit(0), F.lit(window - 1)), 2, window),
        lambda above, row: F.zip_with(above, places(row), rolled),
    )


def _window_minima(rows: Column, window: int) -> Column:
    """The distinct marks that are least in a complete window, or in all rows if there is none."""

    def running(ordered: Column, pick: Callable[[Column, Column], Column]) -> Column:
        return _scan(
            ordered[0], F.slice(ordered, 2, window), lambda a, b: F.zip_with(a, b, pick)
        )

    def least_if_present(earlier: Column, later: Column) -> Column:
        return F.when(earlier < later, earlier).otherwise(later)

    def combined(heads: Column, tails: Column) -> Column:
        def across(head: Column, tail: Column) -> Column:
            return F.zip_with(tail, F.slice(head, 2, F.size(head)), least_if_present)

        straddling = F.zip_with(
            F.slice(heads, 1, window - 1), F.slice(tails, 2, window), across
        )
        minima = F.concat(
            F.flatten(straddling), heads[window - 1], F.slice(tails[0], 1, 1)
        )
        return F.array_compact(F.array_distinct(minima))

    from_start = running(rows, least_if_present)
    from_end = F.reverse(
        bind_once(F.reverse(rows), lambda r: running(r, lambda a, b: F.least(a, b)))
    )
    return bind_once(
        from_start,
        lambda heads: bind_once(from_end, lambda tails: combined(heads, tails)),
    )


def _scan(
    first: Column, steps: Column, advance: Callable[[Column, Column], Column]
) -> Column:
    """``first`` and what each of the steps in turn makes of it."""
    return F.aggregate(
        steps,
        F.array(first).cast("array<array<bigint>>"),
        lambda rows, step: F.concat(
            rows, F.array(advance(F.element_at(rows, -1), step))
        ),
    )


def _deduplicate_hashes(marks: Column) -> Column:
    """Neighbouring pieces can choose the same mark; ``array_distinct`` is quadratic on structs."""
    return F.filter(
        marks, lambda mark, i: (i == 0) | (mark["position"] > marks[i - 1]["position"])
    )
