"""NumPy and Arrow helpers for processing batches of texts within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at byte ``offsets`` into a binary array; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def lookup_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int) -> Iterator[slice]:
    """Yield slices of whole texts, about ``limit`` bytes each, to bound a task's memory usage."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def find_word_bounds(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of true runs in ``in_word``, split at ``offsets``."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word > continues_word[:-1]),
        np.flatnonzero(in_word > continues_word[1:]) + 1,
    )


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each range. Ranges must be non-empty."""
    windows = sliding_uint64(data)
    lengths = ends - starts

    def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[positions] & BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_block(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_block(starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets),
    )
    return hashes
