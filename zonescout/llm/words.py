"""Tokenization and 64-bit hashing of words and word sequences.

Content hashes serve as IDs, so every task on every executor assigns the same ID to the same value
and no vocabulary has to be built, shuffled or broadcast.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from zonescout.llm.arrays import to_list_array, lengths_to_offsets, segment_sums

# Odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts:
    """Non-null texts split on ASCII whitespace and stored as one flat array of words."""

    def __init__(self, texts: pa.ChunkedArray):
        tokens = pc.ascii_split_whitespace(texts).combine_chunks()
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        self._words = tokens.flatten().filter(is_word)
        self.counts = segment_sums(
            is_word, lengths_to_offsets(tokens.value_lengths().to_numpy())
        )
        self.offsets = lengths_to_offsets(self.counts)
        encoded = self._words.cast(pa.binary()).dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        self.names = np.fromiter(hashes, np.uint64)[encoded.indices.to_numpy()]

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, separated by single spaces."""
        return pc.binary_join(
            to_list_array(self._words.filter(mask), segment_sums(mask, self.offsets)),
            " ",
        )


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    hashes = left * _GOLDEN_RATIO_MULTIPLIER
    hashes += right
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 0
) -> np.ndarray:
    """Hash ``hashes[start : start + length]`` for each start. Different seeds give unrelated hashes."""
    lengths = np.broadcast_to(lengths, starts.shape)
    result = np.full(len(starts), seed, dtype=np.uint64)
    for offset in range(lengths.max(initial=0)):
        active = (
            slice(None) if offset < lengths.min() else np.flatnonzero(lengths > offset)
        )
        result[active] = hash_pairs(result[active], hashes[starts[active] + offset])
    return result
