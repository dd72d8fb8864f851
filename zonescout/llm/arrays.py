"""NumPy and Arrow helpers for ragged data: variable-length segments stored in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text to process at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2_000_000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers. Unsigned sums wrap around on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(np.insert(prefix_sums, 0, 0)[offsets])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


class ValueGroups:
    """Sort-based grouping of an array by value.

    ``distinct`` holds the sorted unique values and ``number`` holds each element's group index.
    """

    def __init__(self, values: np.ndarray):
        self._order = np.argsort(values)
        sorted_values = values[self._order]
        is_group_start = is_run_start(sorted_values)
        self._starts = np.flatnonzero(is_group_start)
        self.distinct = sorted_values[self._starts]
        self.number = np.empty(len(values), dtype=np.int64)
        self.number[self._order] = np.cumsum(is_group_start) - 1

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-element ``values`` to one result per group."""
        return ufunc.reduceat(values[self._order], self._starts)

    def examples(self) -> np.ndarray:
        """Return the index of one representative element per group."""
        return self._order[self._starts]


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of non-null texts, each under ``max_bytes`` excluding its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_points = np.flatnonzero(is_run_start(starts // max_bytes))[1:].tolist()
    for start, end in zip([0, *split_points], [*split_points, len(texts)], strict=True):
        yield texts[start:end]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment's raw bytes into one Arrow binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class ByteChunks:
    """Texts split into chunks of ``size`` bytes, ``stride`` apart, that cover every byte.

    An empty text yields one empty chunk. ``owner`` holds the index of each chunk's source text
    and ``length`` holds its unpadded length in bytes.
    """

    PADDING = 256

    def __init__(self, texts: pa.Array, size: int, stride: int):
        data, offsets = flatten_bytes(texts)
        chunk_counts = 1 + np.maximum(0, -((size - np.diff(offsets)) // stride))
        self.owner = segment_ids(chunk_counts)
        self._start = offsets[self.owner] + stride * concat_ranges(0, chunk_counts)
        self.length = np.minimum(size, offsets[self.owner + 1] - self._start)
        self._windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, size)), size
        )

    def rows(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return the selected chunks as a matrix of byte values, right-padded with ``PADDING``."""
        rows = self._windows[self._start[indices]].astype(np.int16)
        rows[np.arange(rows.shape[1]) >= self.length[indices, None]] = self.PADDING
        return rows

    def batches(self, batch_size: int) -> Iterator[slice]:
        return (
            slice(start, start + batch_size)
            for start in range(0, len(self.owner), batch_size)
        )
