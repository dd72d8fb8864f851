"""Shingle sets and adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending document frequency. The prefix of a set of size ``n`` is its first
``n - ceil(t * n) + m`` shingles. If two sets have a Jaccard similarity of at least ``t``, their
prefixes share at least ``m`` shingles. A larger ``m`` needs more lookups but yields fewer false
positives, so each document uses the ``m`` that minimizes its estimated cost.

Shingles unique to one document sort first and cannot match, so they are only counted. Most
documents have too many of them to reach the threshold, and emit an empty shingle list.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonescout.llm.arrays import (
    ValueGroups,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    is_run_start,
    segment_sums,
)
from zonescout.llm.blocks import AggregationResponse, DocumentBlocks, AggregationRequest
from zonescout.llm.words import TokenizedTexts, hash_pairs, hash_sequences

MAX_MATCHES = 12

_SCHEMA = """doc_id long, n_shingles long, digest array<long>, shingles array<long>, prefix long,
    matches long, anchors array<long>"""


def build_prefix_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` per row, plus these for rows that may have a match:

    - ``digest``: a 128-bit hash of the shingle set.
    - ``shingles``: the shingles shared with other rows, rarest first. Empty if no match is possible.
    - ``prefix``: the number of those shingles in the prefix.
    - ``matches``: the required prefix overlap, ``m``.
    - ``anchors``: the minimum and maximum shingle hash from the last prefix position onward.
      Similar sets are likely to share each of the two.
    """
    blocks = DocumentBlocks(docs, block_bytes)
    frequencies = blocks.aggregate(
        lambda block: _ShingleSets(block, width).holders, np.add
    )
    return blocks.apply(
        lambda block, response: _ShingleSets(block, width).prefixed(
            response, threshold
        ),
        _SCHEMA,
        frequencies,
    )


def choose_match_count(frequencies: np.ndarray, plain_prefix: int, size: int) -> int:
    """Return the lowest-cost ``m`` for a set, given the sorted frequencies of its shared shingles.

    Each prefix shingle yields one posting per other document that contains it. A candidate needs
    ``m`` postings, which bounds the number of candidates, and verifying each one costs ``size``.
    """
    postings = np.cumsum(frequencies[: plain_prefix - 1 + MAX_MATCHES] - 1)[
        plain_prefix - 1 :
    ]
    candidates = postings // np.arange(1, len(postings) + 1)
    return 1 + int(np.argmin(postings + candidates * float(size)))


class _ShingleSets:
    """The distinct shingles of each document in a block, as indices into ``holders.names``."""

    def __init__(self, block: pa.Table, width: int):
        self._ids = block["doc_id"]
        words = TokenizedTexts(pc.ascii_lower(block["text"]))
        lengths = np.minimum(words.counts, width)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        groups = ValueGroups(
            hash_sequences(words.names, starts, np.repeat(lengths, counts))
        )

        doc_shingle_pairs = np.sort(segment_ids(counts) << 32 | groups.number)
        doc_shingle_pairs = doc_shingle_pairs[is_run_start(doc_shingle_pairs)]
        self._members = doc_shingle_pairs & 0xFFFFFFFF
        self._sizes = np.bincount(doc_shingle_pairs >> 32, minlength=len(block))
        # Key collisions inflate a frequency equally for all documents; any consistent order works.
        hashes = groups.distinct
        self.holders = AggregationRequest(
            hashes, hashes.astype(np.uint32), np.bincount(self._members)
        )

    def prefixed(self, response: AggregationResponse, threshold: Fraction) -> pa.Table:
        hashes = self.holders.names[self._members]
        frequencies = response.applied_to(self.holders)[self._members]
        offsets = lengths_to_offsets(self._sizes)
        shared_counts = segment_sums(frequencies > 1, offsets)
        min_overlap = -(-self._sizes * threshold.numerator // threshold.denominator)
        shared_counts[shared_counts < min_overlap] = 0

        prefix, matches = np.zeros((2, len(shared_counts)), dtype=np.int64)
        anchors = np.zeros((len(shared_counts), 2), dtype=np.int64)
        shingle_lists = [np.empty(0, dtype=np.int64)]
        for row in np.flatnonzero(shared_counts):
            row_slice = slice(offsets[row], offsets[row + 1])
            order = np.argsort(frequencies[row_slice], kind="stable")[
                -shared_counts[row] :
            ]
            shingle_lists.append(hashes[row_slice][order].view(np.int64))
            plain_prefix = shared_counts[row] - min_overlap[row] + 1
            matches[row] = choose_match_count(
                frequencies[row_slice][order], plain_prefix, self._sizes[row]
            )
            prefix[row] = plain_prefix + matches[row] - 1
            suffix = shingle_lists[-1][prefix[row] - 1 :]
            anchors[row] = suffix.min(), suffix.max()

        digest = np.column_stack(
            [segment_sums(hash_pairs(hashes, seed), offsets) for seed in (1, 2)]
        )
        return pa.table(
            {
                "doc_id": self._ids,
                "n_shingles": self._sizes,
                "digest": to_list_array(
                    digest.ravel().view(np.int64), np.full(len(shared_counts), 2)
                ),
                "shingles": to_list_array(np.concatenate(shingle_lists), shared_counts),
                "prefix": prefix,
                "matches": matches,
                "anchors": to_list_array(
                    anchors.ravel(), np.full(len(shared_counts), 2)
                ),
            }
        )
