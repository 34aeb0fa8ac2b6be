"""A blocked Bloom filter, stored as a DataFrame with one row per block.

A key sets one bit in each of the eight words of a single 512-bit block, so a probe is one lookup
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.llm.corpus import saved

_WORDS = [f"bloom_word_{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORDS)


def _block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, chosen by six bits of a second hash."""
    second_hash = F.xxhash64(F.xxhash64(key))
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(len(_WORDS))
    )
    masks = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return dict(zip(_WORDS, masks, strict=True))


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A filter with no false negatives and about 0.1% false positives at 16 bits per key."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, keys: DataFrame, key: str, bits_per_key: float = 16, max_bytes: int = 2**26
    ) -> "BlockedBloomFilter":
        """Build a filter capped at ``max_bytes``. Excess keys only raise the false positive rate."""
        target_bytes = min(keys.count() * bits_per_key / 8, max_bytes)
        block_count = max(ceil(target_bytes / _BLOCK_BYTES), 1)
        blocks = keys.groupBy(_block_index(key, block_count).alias("bloom_block")).agg(
            *(F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
        )
        return cls(saved(blocks), block_count)

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col``: whether the filter might contain the key; false for a null key."""
        join_condition = _block_index(key, self.block_count) == F.col("bloom_block")
        bit_checks = (
            F.zeroifnull(word).bitwiseAND(mask) != 0
            for word, mask in _bit_masks(key).items()
        )
        return (
            df.join(F.broadcast(self.blocks), join_condition, "left")
            .withColumn(output_col, reduce(and_, bit_checks, F.isnotnull(key)))
            .drop("bloom_block", *_WORDS)
        )
