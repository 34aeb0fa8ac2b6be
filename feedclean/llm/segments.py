"""Split texts into short overlapping segments so that identical byte windows can be co-located.

A window's *anchor* is its minimizer: the minimum hash of its substrings of a fixed shorter length.
Identical windows therefore have the same anchor. Consecutive windows usually share an anchor, and
each such run forms one segment
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from feedclean.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    distinct,
    sliding_uint64,
    mix64,
    concat_ranges,
    find_run_starts,
)

# Compute anchors in batches that fit in the CPU cache.
_SCAN_BATCH_BYTES = 2**15


def windows_per_segment(window: int) -> int:
    """Return the maximum number of windows in a segment, all of which overlap."""
    return window // 2 + 1


def segment_width(window: int) -> int:
    """Return the maximum segment length in symbols, including the terminator."""
    return window + windows_per_segment(window)


def _sliding_hashes(data: np.ndarray, width: int) -> np.ndarray:
    block_hashes = (sliding_uint64(data) & BYTE_MASKS[min(width, 8)]) * GOLDEN_RATIO_64
    block_hashes ^= block_hashes >> 29
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in [*range(0, width - 8, 8), max(width - 8, 0)]:
        hashes += block_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in ``data`` where the sliding window's anchor changes, and the anchors."""
    n_kmers = windows_per_segment(window)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(data) - window + 1, _SCAN_BATCH_BYTES):
        batch = data[batch_start : batch_start + _SCAN_BATCH_BYTES + window - 1]
        min_hashes = _sliding_hashes(batch, window - n_kmers + 1)
        covered = 1
        while step := min(covered, n_kmers - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        changes = find_run_starts(min_hashes)
        starts.append(batch_start + changes)
        anchors.append(min_hashes[changes])
    return np.concatenate(starts), mix64(np.concatenate(anchors))


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, text index, start position and window count of each run within a text."""
    changes, anchors = _find_anchor_changes(data, window)
    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = distinct(np.concatenate([changes, offsets, limits]))
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_text = bounds[:-1] < limits[text_indices]
    starts = bounds[:-1][in_text]
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    return anchors, text_indices[in_text], starts, np.diff(bounds)[in_text]


@dataclass(frozen=True)
class Segments:
    """Columnar segments. Each ``symbols`` row is a segment's bytes, incremented and zero-padded.

    Byte 255 never occurs in UTF-8, so adding one frees zero for use as the string terminator.
    """

    anchor: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    symbols: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> "Segments":
        return Segments(*(getattr(self, field.name)[chosen] for field in fields(self)))

    @property
    def end(self) -> np.ndarray:
        return self.start + self.symbols.argmin(axis=1)

    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode ``symbols``; return each segment's code and the minimum doc id per code."""
        count, width = self.symbols.shape
        values = pa.Array.from_buffers(
            pa.binary(width), count, [None, pa.py_buffer(self.symbols)]
        )
        encoded = values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, self.doc_id)
        return codes, min_doc_ids

    def single_windows(self, window: int) -> "Segments":
        """Explode into one segment per window, using the hash of the full window as its anchor."""
        counts = self.end - self.start - window + 1
        parent = np.repeat(np.arange(len(counts)), counts)
        offsets = concat_ranges(0, counts)
        if not len(parent):
            return self
        flat = self.symbols.ravel()
        starts = parent * segment_width(window) + offsets
        return Segments(
            mix64(_sliding_hashes(flat, window)[starts]),
            self.doc_id[parent],
            self.start[parent] + offsets,
            build_symbol_matrix(flat, starts, np.full(len(starts), window), window),
        )


def build_symbol_matrix(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Copy ranges of ``symbols`` into zero-padded rows for ``Segments.symbols``."""
    width = segment_width(window)
    rows = sliding_window_view(np.append(symbols, np.zeros(width, np.uint8)), width)[
        starts
    ]
    return rows * np.tri(width, k=-1, dtype=np.uint8)[lengths]
