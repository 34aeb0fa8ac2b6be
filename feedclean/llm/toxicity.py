"""A toxicity classifier trained to be invariant to the identity group that a text mentions.

Abusive text often names its target, so a standard classifier learns that the identity term itself
is toxic and rejects neutral texts about that group. Counterfactual logit pairing mitigates this:
each labelled sentence with an identity term is paired with the same sentence about another group,
and the squared difference of their logits is added to the loss (Garg et al., "Counterfactual
fairness in text classification through robustness", 2019).

The model is a sparse logistic regression on words and word prefixes. Weights are non-negative, so
benign words cannot offset an insult. Terms with weaker evidence get a larger L1 penalty (Zou, "The
adaptive lasso and its oracle properties", 2006), which prevents overfitting to incidental words
when labels are scarce.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.llm.arrays import lengths_to_offsets, text_slices
from feedclean.llm.corpus import saved, deduplicate_texts_by_id, sanitized_text
from feedclean.llm.identities import IDENTITY_GROUPS, generate_counterfactual_pairs
from feedclean.llm.terms import Terms
from feedclean.workspace import short_lived_steps

_SLICE_BYTES = 2**21
_PAIRS_PER_BATCH = 256

# Feature selection thresholds: minimum odds ratio and G-test significance at p = 0.01.
_MIN_ODDS_RATIO = 3
_MIN_G_STATISTIC = 6.63

# Cap on the count of distinct words sharing a prefix; higher counts add no signal.
_MAX_TERM_COUNT = 3

# The L1 penalty applies in full at the selection threshold and decays with the squared G statistic.
_L1_PENALTY, _L2_PENALTY = 2.0, 0.2
_STEPS, _STEP_SIZE = 400, 0.3

_SPARSE_ROW_SCHEMA = "places array<int>, values array<double>"


def _extract_features(
    terms: Terms, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_indices, col_indices, counts = terms.counts(vocabulary)
    return row_indices, col_indices, np.minimum(counts, _MAX_TERM_COUNT).astype(float)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression with ``weights`` for the ``vocabulary`` terms and intercept ``bias``."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability that each text is toxic."""
        logits = np.full(len(texts), self.bias)
        for chunk in text_slices(texts, _SLICE_BYTES):
            rows, cols, values = _extract_features(Terms(texts[chunk]), self.vocabulary)
            np.add.at(logits, chunk.start + rows, self.weights[cols] * values)
        return _sigmoid(logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class _SparseMatrix:
    """A COO matrix built from a table of per-row column indices (``places``) and ``values``."""

    def __init__(self, table: pa.Table, num_cols: int):
        self._height, self._width = len(table), num_cols
        lengths = pc.list_value_length(table["places"]).to_numpy()
        self._rows = np.repeat(np.arange(len(table)), lengths)
        self._places = pc.list_flatten(table["places"]).to_numpy().astype(np.int64)
        self._values = pc.list_flatten(table["values"]).to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, weights[self._places] * self._values, self._height
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._places, residuals[self._rows] * self._values, self._width
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], _SLICE_BYTES)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash, as ``text`` and ``toxic``."""
    texts = deduplicate_texts_by_id(docs)
    sampled = (
        labels.select("doc_id", F.col("toxic").cast("boolean").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return saved(
        texts.join(F.broadcast(saved(sampled)), "doc_id").select("text", "toxic")
    )


def _select_toxic_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> dict[int, float]:
    """Return the terms most significantly associated with toxicity, with their G statistics."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            terms = Terms(batch["text"])
            rows, cols, values = _extract_features(
                terms, vocabulary := terms.vocabulary()
            )
            weights = values, values * batch["toxic"].to_numpy()[rows]
            counts = (
                np.bincount(cols, w, len(vocabulary)).astype(np.int64) for w in weights
            )
            yield pa.record_batch(
                [vocabulary.view(np.int64), *counts], ["term", "held", "toxic"]
            )

    total = F.col("held")
    toxic = F.col("toxic")
    non_toxic = F.col("held") - F.col("toxic")
    g_statistic = 2 * (
        F.zeroifnull(toxic * F.log(toxic / total / base_rate))
        + F.zeroifnull(non_toxic * F.log(non_toxic / total / (1 - base_rate)))
    )
    selected_terms = (
        examples.mapInArrow(count_terms, "term bigint, held bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum(total).alias("held"), F.sum(toxic).alias("toxic"))
        .where(toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * non_toxic)
        .select("term", g_statistic.alias("evidence"))
        .where(F.col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return {row.term % 2**64: row.evidence for row in selected_terms.collect()}


def _build_example_features(examples: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Return each distinct feature vector with its example ``count`` and ``toxic`` count."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            rows, *entries = _extract_features(Terms(batch["text"]), vocabulary)
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            arrays = (pa.ListArray.from_arrays(offsets, column) for column in entries)
            yield pa.record_batch(
                [*arrays, batch["toxic"]], ["places", "values", "toxic"]
            )

    featurized = examples.mapInArrow(featurize, f"{_SPARSE_ROW_SCHEMA}, toxic int")
    aggregations = F.count("*").alias("count"), F.sum("toxic").alias("toxic")
    return featurized.groupBy("places", "values").agg(*aggregations)


def _build_counterfactual_deltas(
    examples: DataFrame, vocabulary: np.ndarray, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Count each distinct feature delta caused by swapping an identity term in a sentence."""

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch["text"])
        pairs = (
            pair
            for text in texts
            for pair in generate_counterfactual_pairs(text, groups)
        )
        while sentences := [
            side for pair in islice(pairs, _PAIRS_PER_BATCH) for side in pair
        ]:
            deltas = [Counter() for _ in sentences[::2]]
            entries = (
                arr.tolist()
                for arr in _extract_features(Terms(pa.array(sentences)), vocabulary)
            )
            for row, col, value in zip(*entries, strict=True):
                deltas[row // 2][col] += -value if row % 2 else value
            cols = [sorted(filter(delta.get, delta)) for delta in deltas]
            values = [
                list(map(delta.get, keys))
                for delta, keys in zip(deltas, cols, strict=True)
            ]
            arrays = pa.array(cols, pa.list_(pa.int32())), pa.array(
                values, pa.list_(pa.float64())
            )
            yield pa.record_batch(list(arrays), ["places", "values"])

    return (
        examples.mapInArrow(compute_deltas, _SPARSE_ROW_SCHEMA)
        .groupBy("places", "values")
        .count()
    )


def _fit(
    examples: pa.Table,
    swaps: pa.Table,
    g_stats: np.ndarray,
    base_rate: float,
    swap_penalty: float,
) -> np.ndarray:
    """Run projected gradient descent with Adam; return the term weights followed by the bias."""
    num_terms = len(g_stats)
    l1_penalties = _L1_PENALTY * (_MIN_G_STATISTIC / g_stats) ** 2
    features = _SparseMatrix(examples, num_terms)
    deltas = _SparseMatrix(swaps, num_terms)
    counts = examples["count"].to_numpy()
    toxic_counts = examples["toxic"].to_numpy()
    swap_penalties = 2 * swap_penalty * swaps["count"].to_numpy()
    params = np.append(np.zeros(num_terms), np.log(base_rate / (1 - base_rate)))
    weights, moment1, moment2 = params[:-1], 0, 0
    for step in range(1, _STEPS + 1):
        residuals = (
            counts * _sigmoid(features.times(weights) + params[-1]) - toxic_counts
        )
        weight_gradient = (
            features.transposed_times(residuals)
            + deltas.transposed_times(swap_penalties * deltas.times(weights))
            + (l1_penalties + _L2_PENALTY * weights)
        )
        gradient = np.append(weight_gradient, residuals.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params -= _STEP_SIZE * (1 - step / _STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return params


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    swap_penalty: float = 1.0,
    max_examples: int = 30_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Train a model on document ``text``, using ``labels`` with ``doc_id`` and ``toxic`` columns.

    Training is bounded: it uses the full text of at most ``max_examples`` labelled documents, and a
    vocabulary of at most ``max_terms`` terms plus the identity terms. Only feature rows for that
    vocabulary are collected to the driver. ``swap_penalty`` weights the squared logit difference of
    each counterfactual pair in the loss; 0 trains a standard classifier.

    Null labels and labels without a matching document are ignored, and an id is toxic if any of its
    labels is. Duplicate ids are deduplicated, keeping the maximum text. With no training examples,
    the model classifies nothing as toxic.
    """
    with short_lived_steps(docs.sparkSession):
        examples = _sample_examples(docs, labels, max_examples)
        total, toxic_count = examples.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()
        base_rate = (toxic_count + 0.1) / (total + 1)
        identities = pa.array([" ".join(map(" ".join, identity_groups))])
        toxic_terms = _select_toxic_terms(examples, base_rate, max_terms)
        vocabulary = np.union1d(
            np.fromiter(toxic_terms, np.uint64), Terms(identities).vocabulary()
        )
        # Sort so that floating-point sums are deterministic regardless of partitioning.
        features, swaps = (
            df.coalesce(1).sortWithinPartitions("places", "values").toArrow()
            for df in (
                _build_example_features(examples, vocabulary),
                _build_counterfactual_deltas(examples, vocabulary, identity_groups),
            )
        )
    g_stats = np.array(
        [toxic_terms.get(term, _MIN_G_STATISTIC) for term in vocabulary.tolist()]
    )
    params = _fit(features, swaps, g_stats, base_rate, swap_penalty)
    nonzero_indices = np.flatnonzero(params[:-1])
    return ToxicityModel(
        vocabulary[nonzero_indices], params[nonzero_indices], params[-1]
    )


def _score(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return toxicity(sanitized_text())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the toxicity score (0 to 1) of each row's full ``text``.

    Null text is scored as an empty string. Requires no shuffle.
    """
    return docs.withColumn(output_col, _score(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.where(_score(model) < threshold)
