"""Build Burrows-Wheeler transforms of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and
also computes longest common prefixes (LCP) as in Egidi and Manzini, "Lightweight BWT and LCP
merging via the Gap algorithm" (2017). A collection is a byte array of zero-terminated strings.
Terminators sort by position and never compare equal.
"""

from collections.abc import Sequence

import numpy as np

from feedclean.llm.arrays import lengths_to_offsets

# Two ranks and a position within a shard must fit into one sort key.
MAX_SHARD_SYMBOLS = 2**20


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of one shard. Its BWT is ``symbols[suffix_array - 1]``."""
    size, is_terminator = len(symbols), symbols == 0
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator) - 1, symbols + is_terminator.sum()
    )
    bits = (size + 256).bit_length()
    ranks_per_key, prefix_length = 63 // bits - 1, 1
    while True:
        keys = np.arange(size)
        for step in range(ranks_per_key):
            shifted_ranks = ranks[step * prefix_length :]
            keys[: len(shifted_ranks)] |= shifted_ranks << bits * (ranks_per_key - step)
        keys.sort()
        suffix_array = keys & (2**bits - 1)
        is_new_rank = np.diff(keys >> bits, prepend=-1) > 0
        if is_new_rank.all():
            return suffix_array
        ranks[suffix_array] = np.cumsum(is_new_rank)
        prefix_length *= ranks_per_key


def _lf_mapping(bwt: np.ndarray) -> np.ndarray:
    """Map each row to the row of the suffix that starts one symbol earlier."""
    rows = np.empty(len(bwt), np.int64)
    rows[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    return rows


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' rows so that suffixes are sorted by their first ``depth`` symbols.

    Returns the interleave, as row indices into the concatenated transforms, and each row's LCP
    length with the previous row, capped at ``depth``. Each pass stably sorts the rows by their
    preceding symbol, extending the sorted prefix by one symbol. No suffixes are compared directly.
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in transforms])
    shards = list(zip(offsets, transforms, strict=False))
    preceding = np.concatenate(transforms)
    lf_map = np.concatenate([offset + _lf_mapping(shard) for offset, shard in shards])
    terminator_rows = np.concatenate(
        [offset + np.arange((shard == 0).sum()) for offset, shard in shards]
    )
    size = len(preceding)
    string_count = len(terminator_rows)
    symbol_starts = np.flatnonzero(np.diff(np.sort(preceding, kind="stable"))) + 1

    # Rows with the same prefix so far form a block. Block boundaries persist across passes.
    rows = np.arange(size)
    block_ids = np.zeros(size, np.int32)
    is_block_start = np.ones(size, bool)
    lcp = np.zeros(size, np.min_scalar_type(depth))
    for _ in range(depth):
        order = np.argsort(preceding.take(rows), kind="stable")
        rows = lf_map.take(rows.take(order))
        source_blocks = block_ids.take(order)
        rows[:string_count] = terminator_rows
        np.not_equal(
            source_blocks[string_count:],
            source_blocks[string_count - 1 : -1],
            out=is_block_start[string_count:],
        )
        is_block_start[symbol_starts] = True
        if is_block_start.all():
            break
        lcp += ~is_block_start
        np.cumsum(is_block_start, dtype=np.int32, out=block_ids)
    return rows, lcp
