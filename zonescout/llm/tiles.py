"""Final steps of the Jaccard similarity join for one tile: two size-bounded blocks of sets."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonescout.llm.arrays import ValueGroups, segment_ids, concat_ranges

LINK_SCHEMA = "source long, target long, similarity double"
COUNT_SCHEMA = "set_id long, partners long"

# Shingles per incidence matrix multiplication, which bounds the size of the matrices.
_COLUMNS = 4096


def links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return similar pairs across the tile's two sides, or within it if ``side`` is always 0."""
    left_idx, right_idx, similarity = _find_similar_pairs(tile, threshold)
    ids = tile["doc_id"].to_numpy()
    source = np.minimum(ids[left_idx], ids[right_idx])
    target = np.maximum(ids[left_idx], ids[right_idx])
    return pa.table({"source": source, "target": target, "similarity": similarity})


def partner_counts(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """For each set with a match in the tile, sum the ``copies`` of the sets it matches."""
    left_idx, right_idx, _ = _find_similar_pairs(tile, threshold)
    copies = tile["copies"].to_numpy()
    partners = np.zeros(len(tile), dtype=np.int64)
    np.add.at(partners, left_idx, copies[right_idx])
    np.add.at(partners, right_idx, copies[left_idx])
    return pa.table({"set_id": tile["set_id"], "partners": partners}).filter(
        partners > 0
    )


def spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of the tile's similarity graph, with about one edge per set."""
    edges = links(tile, threshold)
    nodes = ValueGroups(
        np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    )
    src, dst = np.split(nodes.number, 2)
    root = np.arange(len(nodes.distinct))
    in_forest = np.zeros(len(edges), dtype=bool)
    while len(unmerged := np.flatnonzero(root[src] != root[dst])):
        min_root, max_root = np.sort([root[src[unmerged]], root[dst[unmerged]]], axis=0)
        np.minimum.at(root, max_root, min_root)
        merged = np.flatnonzero(root[max_root] == min_root)
        in_forest[unmerged[merged[ValueGroups(max_root[merged]).examples()]]] = True
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return edges.filter(in_forest)


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two row indices and the Jaccard similarity of each matching pair.

    Prefix filtering selects the candidates to verify. A pair's prefixes must share at least the
    minimum overlap for its set sizes minus the length of the longer suffix. That bound is never
    below the smaller ``matches`` of the two sets.
    """
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    sizes = tile["n_shingles"].to_numpy()
    prefix_lengths = tile["prefix"].to_numpy()
    lengths = pc.list_value_length(tile["shingles"]).to_numpy()
    overlap_counter = _OverlapCounter(
        pc.list_flatten(tile["shingles"]).to_numpy(), lengths
    )

    overlap_ratio = threshold / (1 + threshold)
    size_sums = np.add.outer(sizes[left], sizes[right])
    min_overlap = -(-size_sums * overlap_ratio.numerator // overlap_ratio.denominator)
    suffix_lengths = lengths - prefix_lengths
    min_prefix_overlap = min_overlap - np.maximum.outer(
        suffix_lengths[left], suffix_lengths[right]
    )
    is_candidate = (
        overlap_counter.between(left, right, prefix_lengths) >= min_prefix_overlap
    )
    if not side.any():
        is_candidate = np.triu(is_candidate, 1)

    rows = np.flatnonzero(is_candidate.any(1))
    columns = np.flatnonzero(is_candidate.any(0))
    candidate_idx = np.ix_(rows, columns)
    overlap = overlap_counter.between(left[rows], right[columns], lengths)
    match_idx = np.nonzero(
        is_candidate[candidate_idx] & (overlap >= min_overlap[candidate_idx])
    )
    similarity = overlap[match_idx] / (
        size_sums[candidate_idx][match_idx] - overlap[match_idx]
    )
    return left[rows[match_idx[0]]], right[columns[match_idx[1]]], similarity


class _OverlapCounter:
    """Computes pairwise intersection sizes of set prefixes by multiplying incidence matrices."""

    def __init__(self, shingles: np.ndarray, lengths: np.ndarray):
        self._numbers = ValueGroups(shingles).number
        self._starts = np.cumsum(lengths) - lengths

    def between(
        self, left: np.ndarray, right: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        shingle_ids = [
            self._numbers[concat_ranges(self._starts[rows], prefix_lengths[rows])]
            for rows in (left, right)
        ]
        is_present = np.zeros((2, len(self._numbers)), dtype=bool)
        is_present[0, shingle_ids[0]] = is_present[1, shingle_ids[1]] = True
        is_shared = is_present.all(axis=0)
        column_index = np.where(is_shared, np.cumsum(is_shared) - 1, -1)

        def build_incidence_matrix(
            rows: np.ndarray, columns: np.ndarray, width: int
        ) -> np.ndarray:
            in_range = (columns >= 0) & (columns < width)
            matrix = np.zeros((len(rows), width), dtype=np.float32)
            matrix[segment_ids(prefix_lengths[rows])[in_range], columns[in_range]] = 1
            return matrix

        counts = np.zeros((len(left), len(right)), dtype=np.int64)
        num_shared = np.count_nonzero(is_shared)
        for offset in range(0, num_shared, _COLUMNS):
            width = min(_COLUMNS, num_shared - offset)
            left_matrix = build_incidence_matrix(
                left, column_index[shingle_ids[0]] - offset, width
            )
            right_matrix = build_incidence_matrix(
                right, column_index[shingle_ids[1]] - offset, width
            )
            counts += (left_matrix @ right_matrix.T).astype(np.int64)
        return counts
