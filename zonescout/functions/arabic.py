"""Arabic text normalization and dictionary-based phrase replacement."""

import zlib
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName, as_column, constant
from zonescout.functions.text import clean_whitespace

# Maps interchangeable letter variants to their canonical form.
LETTER_VARIANTS = {"أ": "ا", "إ": "ا", "آ": "ا", "ى": "ي", "ة": "ه"}

_NGRAM_LENGTH = 3


def fold_arabic(text: ColumnOrName) -> Column:
    """Replace letter variants with their canonical form."""
    return F.translate(
        text, "".join(LETTER_VARIANTS), "".join(LETTER_VARIANTS.values())
    )


def normalize_arabic(text: ColumnOrName) -> Column:
    """Normalize letter variants and whitespace so that alternative spellings compare equal."""
    return clean_whitespace(fold_arabic(text))


def replace_phrases(text: ColumnOrName, phrases: Sequence[tuple[str, str]]) -> Column:
    """Apply (phrase, replacement) pairs in order, each to the output of the previous one.

    Matches are literal and ignore word boundaries. A trigram index selects the candidate phrases
    for each row, so the per-row cost is nearly independent of the dictionary size.
    """
    if not phrases:
        return as_column(text)
    buckets, unindexed_ids = _build_trigram_index(phrases)
    index = constant(buckets, "array<array<int>>")
    entries = constant(phrases, "array<array<string>>")
    trigrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{_NGRAM_LENGTH}}}))"), 1)
    index_hits = F.transform(
        trigrams, lambda trigram: index[(F.crc32(trigram) % len(buckets)).cast("int")]
    )
    candidate_ids = F.sort_array(
        F.array_union(F.flatten(index_hits), constant(unindexed_ids, "array<int>"))
    )
    return F.aggregate(
        candidate_ids, text, lambda acc, i: F.replace(acc, entries[i][0], entries[i][1])
    )


def _build_trigram_index(
    phrases: Sequence[tuple[str, str]],
) -> tuple[list[list[int]], list[int]]:
    """Return a hash index from trigram to phrase IDs, and the IDs of unindexed phrases.

    Each phrase is keyed by its rarest trigram that no replacement can introduce, so a key absent
    from the original text is also absent from every intermediate result. Phrases with no such
    trigram are left unindexed and must be tried on every row.
    """
    replacement_chars = {char for _, replacement in phrases for char in replacement}
    has_empty_replacement = any(not replacement for _, replacement in phrases)

    def get_candidate_keys(phrase: str) -> list[str]:
        trigrams = (
            phrase[i : i + _NGRAM_LENGTH]
            for i in range(len(phrase) - _NGRAM_LENGTH + 1)
        )
        return (
            []
            if has_empty_replacement
            else [key for key in trigrams if replacement_chars.isdisjoint(key)]
        )

    candidate_keys = [get_candidate_keys(phrase) for phrase, _ in phrases]
    key_counts = Counter(key for keys in candidate_keys for key in keys)
    buckets: list[list[int]] = [[] for _ in range(4 * len(phrases))]
    for phrase_id, keys in enumerate(candidate_keys):
        if keys:
            buckets[
                zlib.crc32(min(keys, key=key_counts.get).encode()) % len(buckets)
            ].append(phrase_id)
    return buckets, [
        phrase_id for phrase_id, keys in enumerate(candidate_keys) if not keys
    ]
