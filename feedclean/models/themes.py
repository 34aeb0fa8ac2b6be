"""Cluster pins into themes finer than categories, using label propagation between pins and terms.

A term is a word, or a tag prefixed with ``#``. Each pin starts in the theme of its most informative
term. Each iteration assigns every term to the theme where it is most overrepresented, then every
pin to the theme with the most votes from its terms, until convergence. Common words have little
affinity for any theme and so carry little weight. The number of themes is inferred from the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.functions.text import tags_of, words_of
from feedclean.models.voting import PinTermIndex, voters_of
from feedclean.operators.groups import top_per_group
from feedclean.operators.joins import join_lookup
from feedclean.workspace import materialize

INPUT_COLUMNS = ("unique_id", "category", "title", "description", "tag_list")

NUM_TYPICAL_WORDS = 10

# Initial score of a term with no category affinity; being exclusive to one category adds up to 1.
_BASE_TERM_SCORE = 0.1

# Votes are scaled to integers so that their sums do not depend on row order.
_VOTE_SCALE = 1_000_000

# Sentinel term shared by every pin. Real term ids start at 1.
_ALL_PINS_TERM_NO = 0


def _update_term_counts(
    reassignments: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Apply ``reassignments`` to the pin ``count`` and ``checksum`` of each term and theme."""
    # A pin with a null id counts toward its theme's size but not toward any term.
    terms = F.when(F.isnotnull("unique_id"), F.col("terms")).otherwise(F.array())
    deltas = reassignments.withColumn(
        "checksum", F.xxhash64("unique_id", "theme")
    ).select(
        F.explode(F.array_append(terms, _ALL_PINS_TERM_NO)).alias("term_no"),
        "theme",
        F.col("change").alias("count"),
        "checksum",
    )
    return materialize(
        (deltas if counts is None else deltas.unionByName(counts))
        .groupBy("term_no", "theme")
        .agg(F.sum("count").alias("count"), F.bit_xor("checksum").alias("checksum"))
        .where(F.col("count") > 0)
    )


def _compute_theme_sizes(counts: DataFrame) -> DataFrame:
    """Return each theme's size (``theme_pins``) and membership ``checksum``."""
    themes = counts.where(F.col("term_no") == _ALL_PINS_TERM_NO)
    return materialize(
        themes.select("theme", F.col("count").alias("theme_pins"), "checksum")
    )


def _compute_term_affinities(
    counts: DataFrame, sizes: DataFrame, index: PinTermIndex, num_pins: int
) -> DataFrame:
    """Return each term's best ``theme``, its ``pins`` count there and its ``gain`` over chance."""
    # Reduce the count by one standard deviation to discount chance co-occurrences.
    share_lower_bound = (F.col("count") - F.sqrt("count")) / F.col("term_pins")
    gain = (share_lower_bound - F.col("theme_pins") / num_pins).alias("gain")
    best_theme = F.max(F.struct(gain, "theme", F.col("count").alias("pins")))
    counts_with_sizes = join_lookup(
        counts, sizes.select("theme", "theme_pins"), "theme"
    )
    return materialize(
        join_lookup(counts_with_sizes, index.vocabulary, "term_no")
        .groupBy("term_no", "term", "term_pins")
        .agg(best_theme.alias("best"))
        .select("term_no", "term", "term_pins", "best.*")
        .withColumn("gain", F.greatest("gain", F.lit(0.0)))
    )


def _initial_votes(pins: DataFrame, index: PinTermIndex, num_pins: int) -> DataFrame:
    """Seed one theme per term, with a vote weighted by how informative the term is."""
    # Informative terms are neither rare nor ubiquitous. Categories only guide initialization.
    categories = pins.select("unique_id", "category")
    theme = F.struct("category").alias("theme")
    pin_terms = index.pins.join(categories, "unique_id").withColumn(
        "term_no", F.explode("terms")
    )
    counts = (
        pin_terms.groupBy("term_no", "category")
        .count()
        .select("term_no", theme, "count")
    )
    sizes = materialize(categories.groupBy(theme).agg(F.count("*").alias("theme_pins")))
    frequency_weight = F.log("term_pins") * F.log(num_pins / F.col("term_pins"))
    return _compute_term_affinities(
        materialize(counts), sizes, index, num_pins
    ).withColumns(
        {
            "theme": F.col("term_no"),
            "vote": frequency_weight * (_BASE_TERM_SCORE + F.col("gain")),
        }
    )


def _propagate_labels(
    pins: DataFrame, index: PinTermIndex
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the final theme assignments, theme sizes and the term affinities behind them."""
    num_pins = max(pins.count(), 1)
    votes = _initial_votes(pins, index, num_pins)
    counts = _update_term_counts(index.moves(votes))
    vote_weight = F.floor(F.col("gain") ** 2 * _VOTE_SCALE) + 1

    # Stop on any repeated assignment, so the loop also terminates if a few pins oscillate.
    sizes, seen = _compute_theme_sizes(counts), set()
    while (checksum := sizes.agg(F.bit_xor("checksum")).first()[0]) not in seen:
        seen.add(checksum)
        affinities = _compute_term_affinities(counts, sizes, index, num_pins)
        previous_votes = votes
        votes = affinities.withColumn("vote", vote_weight)
        counts = _update_term_counts(index.moves(votes, previous_votes), counts)
        sizes = _compute_theme_sizes(counts)
    return (
        materialize(index.moves(votes).select("unique_id", "theme")),
        sizes,
        affinities,
    )


def _summarize_themes(affinities: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each theme's size and most representative terms, naming it after the top term."""
    order_by = [F.desc(F.col("pins") * F.col("gain")), "term"]
    words = F.sort_array(F.collect_list(F.struct("rank_no", "term")))["term"]
    return (
        top_per_group(affinities, "theme", order_by, NUM_TYPICAL_WORDS)
        .groupBy("theme")
        .agg(
            F.get(words, 0).alias("theme_name"),
            F.array_join(words, ", ").alias("typical_words"),
        )
        .join(sizes, "theme")
    )


def find_themes(pins: DataFrame) -> DataFrame:
    """Cluster the pins and return each one's ``theme_name``, ``theme_pins`` and ``typical_words``.

    These columns are null only for pins with no words or tags.
    """
    tags = F.transform(tags_of("tag_list"), lambda tag: F.concat(F.lit("#"), tag))
    all_terms = F.concat(words_of("title", "description"), tags)
    featurized = materialize(
        pins.select("unique_id", "category", all_terms.alias("terms"))
    )
    with voters_of(featurized) as index:
        assignments, sizes, affinities = _propagate_labels(featurized, index)

    pin_themes = join_lookup(
        assignments, materialize(_summarize_themes(affinities, sizes)), "theme"
    )
    return featurized.join(pin_themes, "unique_id", "left").select(
        "unique_id", "category", "theme_name", "theme_pins", "typical_words"
    )
