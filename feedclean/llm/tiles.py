"""Build shingle sets and compare pairs of blocks using bitmap filters and sorted arrays.

The overlap upper bound is from Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set
similarity joins with bitwise operations" (2020).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedclean.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    distinct,
    to_byte_buffer,
    hash_words,
    mix64,
    concat_ranges,
    text_slices,
    find_word_bounds,
)

# With at least this many bits per member, collisions rarely mask differences between two sets.
_BITS_PER_MEMBER = 4
_SLICE_BYTES = 2**18


def shingle_sets(texts: pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles."""
    for text_slice in text_slices(texts, _SLICE_BYTES):
        data, offsets = to_byte_buffer(pc.ascii_lower(texts[text_slice]))
        starts, ends = find_word_bounds(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
        )
        word_counts = np.diff(np.searchsorted(starts, offsets))

        # Zero-pad each text so that one with too few words still produces a single shingle.
        padded_offsets = lengths_to_offsets(word_counts + width)
        word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_words(
            data, starts, ends
        )
        shingles = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            shingles = (
                shingles * GOLDEN_RATIO_64 + word_hashes[shift : shift + len(shingles)]
            )
        shingles = mix64(shingles)
        for start, count in zip(
            padded_offsets.tolist(), word_counts.tolist(), strict=False
        ):
            yield distinct(
                shingles[start : start + max(count - width + 1, min(count, 1))]
            )


def _build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    n_bits = max(64, 1 << (_BITS_PER_MEMBER * max(map(len, sets)) - 1).bit_length())
    bitmaps = np.zeros((len(sets), n_bits), bool)
    for bitmap, members in zip(bitmaps, sets, strict=True):
        bitmap[members.view(np.int64) & (n_bits - 1)] = True
    return np.packbits(bitmaps, axis=1).view(np.uint64)


def _overlaps(members: np.ndarray, others: Sequence[np.ndarray]) -> np.ndarray:
    """Return the intersection size of the sorted array ``members`` with each of ``others``."""
    values = np.concatenate(others)
    is_member = members.take(np.searchsorted(members, values), mode="clip") == values
    return np.add.reduceat(
        is_member, lengths_to_offsets(list(map(len, others)))[:-1], dtype=np.int64
    )


@dataclass(frozen=True)
class Tile:
    """Sets to compare: the first ``split`` against the rest, or all pairs if ``split`` is None."""

    doc_ids: np.ndarray
    sets: Sequence[np.ndarray]
    split: int | None = None

    def links(
        self, threshold: Fraction, groups: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield a set's index, the indices of its matches, and their Jaccard similarities.

        Pairs with the same label in ``groups`` are skipped. The caller may update it while iterating.
        """
        sizes = np.array(list(map(len, self.sets)))
        bitmaps = _build_bitmaps(self.sets)

        def meets_threshold(overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (total - overlap) * threshold.numerator
            )

        for row in range(len(sizes) - 1 if self.split is None else self.split):
            start = row + 1 if self.split is None else self.split
            totals = sizes[row] + sizes[start:]
            # The Hamming distance is a lower bound on the size of the symmetric difference.
            distances = np.bitwise_count(bitmaps[start:] ^ bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            max_overlaps = np.minimum(
                (totals - distances) // 2, np.minimum(sizes[start:], sizes[row])
            )
            in_other_group = True if groups is None else groups[start:] != groups[row]
            candidates = np.flatnonzero(
                meets_threshold(max_overlaps, totals) & in_other_group
            )
            if len(candidates):
                others, totals = start + candidates, totals[candidates]
                overlaps = _overlaps(
                    self.sets[row], [self.sets[other] for other in others.tolist()]
                )
                is_match = meets_threshold(overlaps, totals)
                yield row, others[is_match], (overlaps / (totals - overlaps))[is_match]


def iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    """Yield one tile at a time from rows already sorted by ``left``, ``right`` and ``block``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (left, right), tile_rows in groupby(rows, itemgetter("left", "right")):
        tile_rows = list(tile_rows)
        yield Tile(
            np.array([row["doc_id"] for row in tile_rows]),
            [np.frombuffer(row["shingles"], np.uint64) for row in tile_rows],
            None if left == right else sum(row["block"] == left for row in tile_rows),
        )
