"""Substring deduplication: use recompression to remove passages found in an earlier document.

Runs three passes over the corpus, separated by shuffles:

1. Compute a core symbol for every window of words and find the symbols shared by multiple
   documents. Equal windows have equal cores, so no duplicate is missed.
2. Verify only the windows with a shared core by hashing all their words, and find the first
   document that contains each. Windows are grouped, never compared pairwise.
3. Remove those windows from every later document.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonescout.llm.arrays import ValueGroups, to_list_array, concat_ranges, segment_sums
from zonescout.llm.blocks import (
    BLOCK_BYTES,
    AggregationResponse,
    DocumentBlocks,
    AggregationRequest,
)
from zonescout.llm.recompression import compute_core_symbols
from zonescout.llm.words import TokenizedTexts, hash_sequences

WINDOW_WORDS = 13

# A lower value produces fewer cores, but they are too common to be a selective filter.
CORE_WORDS = 5

_SCHEMA = """doc_id long, n_words long, n_removed long, text string,
    removed array<struct<start: long, end: long>>"""


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    core_words: int = CORE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the
    remaining words joined by single spaces) and ``removed`` (the removed ranges of word positions).
    Duplicates are detected on the original text, and repeats within a single document are kept.

    A null text has no words. Rows with the same id are not deduplicated against each other, rows
    with a null id are excluded from matching, and other columns are ignored. Two windows are
    considered equal if both a 64-bit hash of their words and the bucket of a second hash match.
    ``core_words`` and ``block_bytes`` never affect the result.
    """
    if min(window, core_words) < 1:
        raise ValueError("window and core_words must be positive")

    def parse_block(block: pa.Table) -> _ParsedBlock:
        return _ParsedBlock(block, window, core_words)

    blocks = DocumentBlocks(docs, block_bytes)
    core_counts = blocks.aggregate(
        lambda block: parse_block(block).core_holders, np.add
    )
    first_doc_ids = blocks.aggregate(
        lambda block, response: parse_block(block).first_documents(response),
        np.minimum,
        core_counts,
    )
    return blocks.apply(
        lambda block, *responses: parse_block(block).cut(*responses),
        _SCHEMA,
        core_counts,
        first_doc_ids,
    )


class _ParsedBlock:
    """A block's windows and their cores. Recomputed in each pass, which is cheaper than caching."""

    def __init__(self, block: pa.Table, window: int, core_words: int):
        self._ids, self._window = block["doc_id"], window
        self._words = TokenizedTexts(block["text"])
        counts = (
            np.maximum(self._words.counts - window + 1, 0)
            * self._ids.is_valid().to_numpy()
        )
        self._starts = concat_ranges(self._words.offsets[:-1], counts)
        self._owners = np.repeat(self._ids.fill_null(0).to_numpy(), counts)
        self._cores = ValueGroups(
            compute_core_symbols(self._words.names, self._starts, window, core_words)
        )

    @cached_property
    def core_holders(self) -> AggregationRequest:
        """Document count per core, capped at 2. Key collisions only add extra candidates."""
        min_ids, max_ids = (
            self._cores.reduce(ufunc, self._owners)
            for ufunc in (np.minimum, np.maximum)
        )
        hashes = self._cores.distinct
        return AggregationRequest(
            hashes, hashes.astype(np.uint32), 1 + (min_ids != max_ids)
        )

    def first_documents(self, core_counts: AggregationResponse) -> AggregationRequest:
        _, _, request = self._suspects(core_counts)
        return request

    def cut(
        self, core_counts: AggregationResponse, first_doc_ids: AggregationResponse
    ) -> pa.Table:
        candidates, groups, request = self._suspects(core_counts)
        is_duplicate = (
            first_doc_ids.applied_to(request)[groups.number] < self._owners[candidates]
        )
        starts = self._starts[candidates[is_duplicate]]
        window_ends = np.zeros(len(self._words.names), dtype=np.int64)
        window_ends[starts] = starts + self._window
        is_removed = np.maximum.accumulate(window_ends) > np.arange(len(window_ends))
        return pa.table(
            {
                "doc_id": self._ids,
                "n_words": self._words.counts,
                "n_removed": segment_sums(is_removed, self._words.offsets),
                "text": self._words.joined(~is_removed),
                "removed": self._spans(starts),
            }
        )

    def _suspects(
        self, core_counts: AggregationResponse
    ) -> tuple[np.ndarray, ValueGroups, AggregationRequest]:
        """Return the windows with a shared core, their groups by content, and each group's min id."""
        is_shared = core_counts.applied_to(self.core_holders) > 1
        candidates = np.flatnonzero(is_shared[self._cores.number])
        tokens = self._words.names
        starts = self._starts[candidates]
        groups = ValueGroups(hash_sequences(tokens, starts, self._window))
        keys = hash_sequences(tokens, starts[groups.examples()], self._window, seed=1)
        min_ids = groups.reduce(np.minimum, self._owners[candidates])
        return candidates, groups, AggregationRequest(groups.distinct, keys, min_ids)

    def _spans(self, starts: np.ndarray) -> pa.Array:
        """Merge the adjacent or overlapping windows at ``starts`` into spans for each document."""
        row_indices = np.searchsorted(self._words.offsets, starts, side="right") - 1
        starts = starts - self._words.offsets[row_indices]
        is_span_start = np.ones(len(starts), dtype=bool)
        is_span_start[1:] = (np.diff(row_indices) > 0) | (
            np.diff(starts) > self._window
        )
        ends = starts[np.roll(is_span_start, -1)] + self._window
        spans = pa.StructArray.from_arrays(
            [starts[is_span_start], ends], ["start", "end"]
        )
        return to_list_array(
            spans, np.bincount(row_indices[is_span_start], minlength=len(self._ids))
        )
