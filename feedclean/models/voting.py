"""Iteratively assign pins to themes by weighted term voting, without reshuffling the pins.

Pins are hash-partitioned into blocks once, with their terms encoded as integer ids. Each iteration
sends a block only its own terms' votes, so neither pins nor vocabulary have to fit on one machine.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.operators.joins import SkewedKey, join_lookup
from feedclean.operators.ordered import with_row_number
from feedclean.workspace import cached, materialize

# Approximate cap on term occurrences per block. Using several blocks per task balances the load.
_TERM_OCCURRENCES_PER_BLOCK = 2_000_000
_BLOCKS_PER_TASK = 4

_NO_THEME = -1
_PINS_SCHEMA = "block int, unique_id string, terms array<int>"


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _encode_terms(pins: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Encode a block's terms as integer ids, merging rows that share a ``unique_id``."""
    pins = pins.sort_by("unique_id")
    run_starts = np.flatnonzero(_find_run_starts(pins["unique_id"].to_numpy()))
    terms = pins["terms"].combine_chunks()
    term_ids = vocabulary["term_no"].take(pc.index_in(terms.values, vocabulary["term"]))
    offsets = terms.offsets.take(np.append(run_starts, len(pins)))
    encoded = pa.ListArray.from_arrays(offsets, term_ids.combine_chunks())
    return (
        pins.select(["block", "unique_id"])
        .take(run_starts)
        .append_column("terms", encoded)
    )


def _select_top_themes(terms: pa.ListArray, ballots: pa.Table) -> np.ndarray:
    """Return the top-voted theme for each term list, breaking ties by highest theme id."""
    ballots = ballots.sort_by("theme")
    top_themes = np.full(len(terms), _NO_THEME, np.int32)
    vote_indices = pc.index_in(terms.flatten(), ballots["term_no"].combine_chunks())
    if vote_indices.null_count == len(vote_indices):
        return top_themes

    # Pack both indices into one 64-bit key so a single sort groups the votes by pin and theme.
    pin_indices = (
        terms.value_parent_indices().filter(vote_indices.is_valid()).to_numpy()
    )
    vote_indices = (
        np.sort(pin_indices << 32 | vote_indices.drop_null().to_numpy()) & 0xFFFFFFFF
    )
    themes = ballots["theme"].to_numpy()[vote_indices]
    run_starts = np.flatnonzero(
        _find_run_starts(pin_indices) | _find_run_starts(themes)
    )
    vote_totals = np.add.reduceat(ballots["vote"].to_numpy()[vote_indices], run_starts)
    pin_indices = pin_indices[run_starts]
    themes = themes[run_starts]

    max_votes = np.full(len(terms), -np.inf)
    np.maximum.at(max_votes, pin_indices, vote_totals)
    is_max = vote_totals == max_votes[pin_indices]
    np.maximum.at(top_themes, pin_indices[is_max], themes[is_max])
    return top_themes


def _compute_reassignments(pins: pa.Table, ballots: pa.Table) -> pa.Table:
    terms, deltas = pins["terms"].combine_chunks(), []
    themes = {
        x: _select_top_themes(terms, ballots.filter(pc.equal(ballots["change"], x)))
        for x in (1, -1)
    }
    for sign, theme_ids in themes.items():
        changed = np.flatnonzero((themes[1] != themes[-1]) & (theme_ids != _NO_THEME))
        rows = pins.take(changed).append_column("theme", pa.array(theme_ids[changed]))
        deltas.append(
            rows.append_column(
                "change", pa.array(np.full(len(changed), sign, np.int64))
            )
        )
    return pa.concat_tables(deltas)


@dataclass(frozen=True)
class PinTermIndex:
    """Holds ``pins`` with integer-encoded ``terms`` and the ``vocabulary`` that decodes them.

    The vocabulary has ``term``, ``term_pins`` and ``term_no``, a 1-based id in term sort order.
    """

    pins: DataFrame
    vocabulary: DataFrame
    _block_terms: DataFrame
    _by_term: SkewedKey

    def moves(self, ballots: DataFrame, previous: DataFrame | None = None) -> DataFrame:
        """Return the pins whose theme under ``ballots`` differs from any ``previous`` assignment.

        Each input row is the ``vote`` of a ``term_no`` for a ``theme``. A reassigned pin gets a row
        with ``change`` 1 for its new theme and a row with ``change`` -1 for its old theme, if any.
        """
        vote_cols = ("term_no", "theme", F.col("vote").cast("double"))
        all_votes = ballots.select(*vote_cols, F.lit(1).alias("change"))
        if previous is not None:
            all_votes = all_votes.union(previous.select(*vote_cols, F.lit(-1)))
        block_votes = self._by_term.join(self._block_terms, all_votes)
        blocks = self.pins.groupBy("block").cogroup(block_votes.groupBy("block"))
        return blocks.applyInArrow(
            _compute_reassignments, f"{_PINS_SCHEMA}, theme int, change bigint"
        )


@contextmanager
def voters_of(described: DataFrame) -> Iterator[PinTermIndex]:
    """Yield a cached index of pins with ``unique_id`` and ``terms``, merging duplicate ids."""
    num_occurrences = described.agg(F.zeroifnull(F.sum(F.size("terms")))).first()[0]
    cores = described.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        ceil(num_occurrences / _TERM_OCCURRENCES_PER_BLOCK), cores * _BLOCKS_PER_TASK
    )
    num_partitions = ceil(num_blocks / _BLOCKS_PER_TASK)
    block = (
        F.pmod(F.xxhash64("unique_id"), F.lit(num_blocks)).cast("int").alias("block")
    )
    non_empty = described.where(F.size("terms") > 0)
    partitioned = non_empty.select(block, "unique_id", "terms").repartition(
        num_partitions, "block"
    )

    occurrences = partitioned.select("block", F.explode("terms").alias("term"))
    counts = materialize(occurrences.groupBy("block", "term").count())
    frequencies = counts.groupBy(F.col("term").alias("text")).agg(
        F.sum("count").alias("term_pins")
    )
    ranked = with_row_number(frequencies, "term_no", ["text"]).withColumnRenamed(
        "text", "term"
    )
    vocabulary = materialize(ranked.withColumn("term_no", F.col("term_no").cast("int")))
    block_vocab = materialize(
        join_lookup(counts, vocabulary, "term").drop("count", "term_pins")
    )
    block_terms = block_vocab.drop("term")

    cogrouped = partitioned.groupBy("block").cogroup(block_vocab.groupBy("block"))
    encoded = cogrouped.applyInArrow(_encode_terms, _PINS_SCHEMA)
    with cached(
        encoded.repartition(num_partitions, "block").sortWithinPartitions("block")
    ) as pins:
        yield PinTermIndex(
            pins, vocabulary, block_terms, SkewedKey(block_terms, "term_no")
        )
