"""Mix sources to target weights by balanced sampling.

A source sampled at a rate of 1.4 contributes every document once, and a second time with
probability 0.4. Independent draws would miss the target by a few of the longest documents. The cube
method (Deville and Tillé, "Efficient balanced sampling", 2004) instead moves the probabilities in
an unbiased random walk that preserves the expected word and document counts, until nearly all are
0 or 1 (the flight phase). The few that remain are then rounded together (the landing phase).

Each source is partitioned into blocks that run the flight phase in parallel. Undecided documents
are merged into fewer blocks until one remains for the landing phase, so no task ever has to hold a
whole source.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.llm.corpus import WORD_PATTERN, keeping_only_result, saved
from feedclean.operators.joins import join_lookup

# The flight phase stops at this many undecided documents, few enough to enumerate all roundings.
LANDING_SIZE = 12

# Landing cost of being off by one document, as a word error relative to the mean document size.
_DOCUMENT_COUNT_PENALTY = 0.05

# A document larger than this multiple of the mean size is an outlier.
_OUTLIER_FACTOR = 4
_TOLERANCE = 1e-9


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along ``direction`` that keeps its probabilities in [0, 1]."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / abs(direction)).min(axis=-1)


def _snap_to_bounds(probs: np.ndarray) -> np.ndarray:
    return np.where(abs(probs - probs.round()) < _TOLERANCE, probs.round(), probs)


def _round_largest_document(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray | None:
    """Round the first document's probability to 0 or 1, adjusting the rest to preserve the totals.

    Expects documents in descending size order. The longer half of the rest moves in the opposite
    direction and the shorter half in the same direction. If only one outcome can be balanced, it is
    chosen. Returns None if neither can.
    """
    is_longer = np.arange(1, len(sizes)) <= len(sizes) // 2
    halves = np.array([is_longer, ~is_longer]) * (probs * (1 - probs))[1:]
    constraints = np.array([np.ones(len(sizes)), sizes])
    coeffs, _, rank, _ = np.linalg.lstsq(
        constraints[:, 1:] @ halves.T, -constraints[:, 0], _TOLERANCE
    )
    direction = np.append(1, coeffs @ halves)
    outcome = int(rng.random() < probs[0])
    for step in (outcome - probs[0], 1 - outcome - probs[0]):
        if rank == 2 and _max_step_size(probs, step * direction) >= 1:
            return _snap_to_bounds(probs + step * direction)
    return None


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but ``LANDING_SIZE`` probabilities, preserving their sum and size-weighted sum.

    Outliers are rounded first, as nothing could balance them at the end. The rest are processed in
    triples of similar size. For a triple, the null space of the two constraints is spanned by the
    cross product of its sizes with (1, 1, 1). Its probabilities move along it until one is 0 or 1.
    """
    order = np.argsort(-sizes, kind="stable")
    probs, sizes = probs[order], sizes[order]
    while len(undecided := _fractional_indices(probs)) > LANDING_SIZE:
        if sizes[undecided[0]] <= _OUTLIER_FACTOR * sizes[undecided].mean():
            break
        if (
            updated := _round_largest_document(probs[undecided], sizes[undecided], rng)
        ) is None:
            break
        probs[undecided] = updated
    while (excess := len(undecided := _fractional_indices(probs)) - LANDING_SIZE) > 0:
        triples = undecided[: 3 * min(len(undecided) // 3, excess)].reshape(-1, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        forward, backward = (
            _max_step_size(probs[triples], d) for d in (direction, -direction)
        )
        is_forward = rng.random(len(triples)) * (forward + backward) < backward
        steps = np.where(is_forward, forward, -backward)[:, None] * direction
        probs[triples] = _snap_to_bounds(probs[triples] + steps)
    return probs[np.argsort(order)]


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities, minimising the error in word and document counts."""
    probs, undecided = probs.copy(), _fractional_indices(probs)
    if len(undecided):
        roundings = (
            np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
        )
        errors = roundings - probs[undecided]
        word_errors = errors @ sizes[undecided] / max(sizes[undecided].mean(), 1)
        costs = abs(word_errors) + _DOCUMENT_COUNT_PENALTY * abs(errors.sum(axis=1))
        probs[undecided] = roundings[costs.argmin()]
    return probs


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("ticket")
    sizes = block["size"].to_numpy()
    block_count = block["blocks"][0].as_py()
    rng = np.random.default_rng([block_count, block["ticket"][0].as_py() % 2**64])
    probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if block_count == 1:
        probs = run_landing_phase(probs, sizes)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probs)
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by allocating the budget by weight and redistributing any excess over a cap."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_total, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - (capped_total or 0)) / uncapped_weight) <= scale
        ):
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


@keeping_only_result
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    *,
    seed: int = 0,
    block_rows: int = 4096,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` has ``source`` and ``weight``. A budget of ``total_share`` times the total word
    count is allocated by weight, with each source capped at ``max_copies`` times its own size. The
    result has ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, ``copies`` and the sampled word count ``taken``. A source misses its target by less
    than its longest document, and usually by a few words. Inclusion probabilities are exact, except
    for the last ``LANDING_SIZE`` documents of a source and those too long for the rest to balance.
    The same seed gives the same mix on any cluster.

    Null text is treated as empty, and null sources and ids as ordinary values. A source whose
    weight is missing, null or negative contributes nothing, and one with several weights uses the
    maximum. Rows with the same id and source count as one document with their sizes summed. Other
    columns are ignored.
    """
    if total_share < 0 or max_copies < 1 or block_rows < 2 * LANDING_SIZE:
        raise ValueError("total_share, max_copies or block_rows is too small")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
    doc_sizes = saved(
        docs.select("doc_id", source_key, word_count.alias("size"))
        .groupBy("doc_id", "origin")
        .agg(F.sum("size").alias("size"))
    )
    sources = saved(
        doc_sizes.groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / block_rows).alias("blocks"),
        )
        .join(
            weights.groupBy(source_key).agg(F.max("weight").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    total_words, max_blocks = sources.agg(F.sum("source_size"), F.max("blocks")).first()
    sources = _with_targets(sources, total_share * (total_words or 0), max_copies).drop(
        "weight"
    )

    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    undecided = join_lookup(doc_sizes, sources, "origin").withColumns(
        {"chance": rate % 1, "ticket": F.xxhash64(F.lit(seed), "doc_id")}
    )
    decided = undecided.limit(0).withColumn("block", F.lit(0))
    fan_in = block_rows // LANDING_SIZE
    while True:
        undecided = undecided.withColumn("block", F.pmod("ticket", "blocks"))
        sampled = undecided.groupBy("origin", "block").applyInArrow(
            _sample_block, undecided.schema
        )
        if (max_blocks or 1) == 1:
            break
        sampled = saved(sampled)
        max_blocks = -(-max_blocks // fan_in)
        decided = decided.unionByName(sampled.where("chance in (0, 1)"))
        undecided = sampled.where("chance not in (0, 1)")
        undecided = undecided.withColumn("blocks", F.ceil(F.col("blocks") / fan_in))

    copies = (F.floor(rate) + F.col("chance")).cast("int")
    return decided.unionByName(sampled).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, the number of times computed by ``plan_mix``.

    The plan grows with the corpus, so it is never broadcast. A hash join avoids sorting the texts.
    """
    join_key = F.struct("doc_id", "source").alias("unit")
    return (
        docs.select(join_key, F.struct("*").alias("row"))
        .join(
            plan.where("copies > 0").select(join_key, "copies").hint("shuffle_hash"),
            "unit",
        )
        .select(F.inline(F.array_repeat("row", F.col("copies"))))
    )
