"""Recompression (Jez, 2015): parse text so that equal substrings match except at their boundaries.

Two kinds of round alternate. Run compression replaces each run of a symbol with a new symbol. Pair
compression partitions the alphabet into left and right symbols and replaces each left-right pair
with a new symbol. New symbols are content hashes and the partition is hash-based too, so the whole
corpus is parsed with the same grammar regardless of which task processes a document.

Both steps only consider adjacent symbols, so only the first and last symbol of a substring can be
merged with the surrounding text. Dropping those in each round leaves the substring's core: a few
high-level symbols that are identical wherever the substring occurs.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from zonescout.llm.arrays import is_run_start
from zonescout.llm.words import hash_pairs, hash_sequences


class CompressionRound(NamedTuple):
    """The output ``symbols`` of one round, and three boolean masks over its input symbols."""

    symbols: np.ndarray
    starts_symbol: np.ndarray
    may_join_previous: np.ndarray
    may_join_next: np.ndarray


def compress_runs(symbols: np.ndarray) -> CompressionRound:
    is_start = is_run_start(symbols)
    lengths = np.diff(np.flatnonzero(is_start), append=len(symbols)).astype(np.uint64)
    new_symbols = symbols[is_start]
    is_run = lengths > 1
    new_symbols[is_run] = hash_pairs(new_symbols[is_run], lengths[is_run])
    all_true = np.ones(len(symbols), dtype=bool)
    return CompressionRound(new_symbols, is_start, all_true, all_true)


def compress_pairs(symbols: np.ndarray, seed: int) -> CompressionRound:
    is_left = hash_pairs(symbols, seed).view(np.int64) < 0
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    new_symbols = symbols.copy()
    new_symbols[pair_starts] = hash_pairs(
        symbols[pair_starts], symbols[pair_starts + 1]
    )
    is_start = np.ones(len(symbols), dtype=bool)
    is_start[pair_starts + 1] = False
    return CompressionRound(new_symbols[is_start], is_start, ~is_left, is_left)


def compute_core_symbols(
    tokens: np.ndarray, starts: np.ndarray, width: int, min_tokens: int
) -> np.ndarray:
    """Hash the highest-level core spanning at least ``min_tokens`` in each ``width``-token window.

    The result depends only on the tokens in the window, so ``tokens`` may hold concatenated texts.
    Adjacent windows often have the same core, especially when they are wide.
    """
    cores = np.empty(len(starts), dtype=np.uint64)
    symbols = tokens
    token_offsets = np.arange(len(tokens) + 1, dtype=np.int32)
    windows = np.arange(len(starts))
    low = starts
    high = starts + width
    for level in count():
        if not len(windows):
            return cores
        compressed = (
            compress_pairs(symbols, level) if level % 2 else compress_runs(symbols)
        )
        parent = np.cumsum(compressed.starts_symbol) - 1
        token_offsets = token_offsets[np.append(compressed.starts_symbol, True)]
        next_low = parent[low] + compressed.may_join_previous[low]
        next_high = parent[high - 1] + ~compressed.may_join_next[high - 1]

        is_wide_enough = (
            token_offsets[next_high] - token_offsets[next_low] >= min_tokens
        )
        done = np.flatnonzero(~is_wide_enough)
        active = np.flatnonzero(is_wide_enough)
        cores[windows[done]] = hash_sequences(
            symbols, low[done], high[done] - low[done]
        )
        windows = windows[active]
        low = next_low[active]
        high = next_high[active]
        symbols = compressed.symbols
