"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary."""

import json
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName
from zonescout.llm.arrays import (
    to_binary_array,
    to_list_array,
    slice_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
)
from zonescout.llm.expressions import empty_if_null

# Byte-level pre-tokenization pattern. Symbols only merge within a single matched piece.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizers library treats characters added after this version as neither letters nor digits.
UNICODE_VERSION = "16.0"

# Limit the tokenizer file size because the vocabulary is broadcast.
MAX_FILE_BYTES = 64_000_000

# Limits for each Python worker's token id cache: number of pieces, and bytes per piece.
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 32

_REMOVED = -1


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer matching the tokenizers library, without adding or skipping special tokens."""

    tables: Broadcast

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str | Path,
        unicode_version: str = UNICODE_VERSION,
    ) -> Self:
        """Load a byte-level BPE tokenizer from a local file in the tokenizers JSON format.

        Pre-tokenization is pinned to ``unicode_version``, so token ids stay stable when a
        dependency adds support for new scripts.
        """
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        tables = _build_lookup_tables(config) | {
            "too_new": _characters_added_after(spark, unicode_version)
        }
        return cls(spark.sparkContext.broadcast(tables))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids. Null gives an empty array; special tokens map to their ids."""
        return self.map_texts(Codec.encode, "array<int>", text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        tables = self.tables

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(Codec(tables.value).decode, batches)

        return decode(ids)

    def map_texts(
        self,
        func: Callable[["Codec", pa.Array], pa.Array],
        return_type: str,
        text: ColumnOrName,
    ) -> Column:
        """Apply ``func(codec, texts)`` in an Arrow UDF, so several steps can run in one worker."""
        tables = self.tables

        @F.arrow_udf(return_type)
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(tables.value)
            for texts in batches:
                yield pa.concat_arrays(
                    [func(codec, chunk) for chunk in slice_by_bytes(texts)]
                )

        return tokenize(F.make_valid_utf8(empty_if_null(text)))


def merge(
    piece: Iterable[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first, breaking ties by leftmost position.

    ``ranks[left][right]`` is the 1-based rank of a pair, and ``ranks`` ends with an empty sentinel
    entry. ``merged_ids`` is indexed by rank.

    Symbols are stored in a doubly linked list and candidate merges in a heap. The heap uses lazy
    deletion: stale entries are skipped when popped. This keeps the cost at ``O(n log n)``, even
    for a piece of a million bytes.
    """
    symbols = [*piece, _REMOVED]
    size = len(symbols)
    next_index = [*range(1, size + 1)]
    prev_index = [*range(-1, size - 1)]
    heap = [
        rank * size + left
        for left in range(size - 2)
        if (rank := ranks[symbols[left]].get(symbols[left + 1]))
    ]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), size)
        right = next_index[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        merged_id = symbols[left] = merged_ids[rank]
        symbols[right] = _REMOVED
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if rank := ranks[symbols[before]].get(merged_id):
            heappush(heap, rank * size + before)
        if rank := ranks[merged_id].get(symbols[after]):
            heappush(heap, rank * size + left)
    return [symbol for symbol in symbols if symbol != _REMOVED]


class Codec:
    """A per-task encoder and decoder that operates on Arrow arrays."""

    def __init__(self, tables: dict):
        self._ranks = tables["ranks"]
        self._results = tables["results"]
        self._byte_id = tables["byte_ids"].__getitem__
        self._strings = pa.array([*tables["strings"], b""], pa.large_binary())
        self._added = {
            text: array("i", [id_]).tobytes() for text, id_ in tables["added"].items()
        }
        added_token_pattern = "|".join(
            map(regex.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})")
        self._pieces = regex.compile(PIECE_PATTERN)
        self._too_new = dict.fromkeys(
            map(ord, tables["too_new"]), "\N{REPLACEMENT CHARACTER}"
        )
        self._has_none_too_new = frozenset(tables["too_new"]).isdisjoint
        # Workers keep their copy of a broadcast between tasks, so a cache stored in it persists too.
        self._known: dict[bytes, bytes] = tables.setdefault("known", {})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. A space next to a visible character always starts a piece,
        so texts are split there first and each distinct word is encoded only once."""
        data, offsets = flatten_bytes(texts)
        is_visible = (data > ord(" ")) & (data <= ord("~"))
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (
            is_visible[:-2] | is_visible[2:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        get_cached = self._known.get
        packed_ids = [
            get_cached(word) or self._of_word(word)
            for word in words.dictionary.to_numpy(False)
        ]
        self._make_room()
        ids, byte_offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(words.indices)
        )
        return to_list_array(
            ids.view(np.int32),
            np.diff(byte_offsets[np.searchsorted(boundaries, offsets)]) // 4,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._strings) - 1
        tokens = self._strings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, byte_offsets = flatten_bytes(tokens)
        texts = to_binary_array(
            data,
            byte_offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            (text.as_py().decode(errors="replace") for text in texts), pa.string()
        )

    def _of_word(self, word: bytes) -> bytes:
        """Encode a word and return its token ids packed as 32-bit integers."""
        text = word.decode()
        if text in self._added:
            return self._added[text]
        is_single_piece = text.removeprefix(" ").isalpha() and self._has_none_too_new(
            text
        )
        parts = [text] if is_single_piece else self._parts(text)
        if len(parts) == 1:
            ids = array(
                "i", merge(map(self._byte_id, word), self._ranks, self._results)
            ).tobytes()
        else:
            pieces = map(str.encode, parts)
            ids = b"".join(
                [self._known.get(piece) or self._of_word(piece) for piece in pieces]
            )
        if len(word) <= _MAX_CACHED_PIECE_LENGTH:
            self._known[word] = ids
        return ids

    def _parts(self, text: str) -> list[str]:
        parts = self._around_added.split(text)
        if len(parts) > 1:
            return parts
        if self._has_none_too_new(text):
            return self._pieces.findall(text)
        matches = self._pieces.finditer(text.translate(self._too_new))
        return [text[match.start() : match.end()] for match in matches]

    def _make_room(self) -> None:
        """Evict excess cache entries, newest first, since frequent words tend to be cached early."""
        for _ in range(len(self._known) - _MAX_CACHED_PIECES):
            self._known.popitem()


def _build_lookup_tables(config: dict) -> dict:
    """Build the encoding and decoding tables from built-in types so executors can unpickle them."""
    _validate_tokenizer_config(config)
    vocab = config["model"]["vocab"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    byte_to_char = _byte_to_unicode()
    char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}

    token_bytes = [b""] * (1 + max((vocab | added_tokens).values()))
    for token, id_ in (vocab | added_tokens).items():
        is_byte_encoded = all(char in char_to_byte for char in token)
        token_bytes[id_] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    ranks = [{} for _ in range(len(token_bytes) + 1)]
    merged_ids = [_REMOVED]
    for rank, pair in enumerate(config["model"]["merges"], start=1):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[vocab[left]][vocab[right]] = rank
        merged_ids.append(vocab[left + right])
    byte_ids = [vocab[char] for char in byte_to_char]
    return dict(
        strings=token_bytes,
        ranks=ranks,
        results=merged_ids,
        byte_ids=byte_ids,
        added=added_tokens,
    )


def _characters_added_after(spark: SparkSession, unicode_version: str) -> str:
    """Return the letters and digits missing from a Unicode version, using Spark's bundled ICU."""
    unassigned_set = spark._jvm.com.ibm.icu.text.UnicodeSet(
        f"[:^Age={unicode_version}:]"
    )
    # Complement twice so that ICU serializes the set as explicit ranges, not by property name.
    range_pattern = unassigned_set.complement().complement().toPattern(True)
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    return "".join(
        re.findall(range_pattern, regex.sub(r"[^\p{L}\p{N}]+", "", all_chars))
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
        or not all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, with added tokens such as <|end|>"
        )


def _byte_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible in Latin-1, else U+0100 onward."""
    substitute_chars = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitute_chars)
        for char in latin1_chars
    ]
