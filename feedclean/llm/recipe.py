"""Settings and helpers for turning a directory of corpus tables into training data."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedclean.llm.decontamination import find_contamination
from feedclean.llm.mixing import plan_mix
from feedclean.llm.token_store import write_tokens
from feedclean.llm.toxicity import ToxicityModel, train_toxicity
from feedclean.operators.ordered import with_row_number
from feedclean.workspace import new_scratch_folder

TOXICITY_THRESHOLD = 0.3
NGRAM_SIZE = 10
MIN_REPEAT_BYTES = 50

# Weights are assigned round-robin to the sources, sorted by name.
WEIGHT_CYCLE = (3, 1, 2)
MIX_BUDGET_RATIO = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 25% holdout set used to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels that are not held out."""
    labels = table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity(table(spark, data_dir, "documents"), labels)


def find_benchmark_contamination(docs: DataFrame, data_dir: str) -> DataFrame:
    """Find n-gram overlap between ``docs`` and the benchmark."""
    return find_contamination(
        docs, table(docs.sparkSession, data_dir, "benchmark"), NGRAM_SIZE
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan the mix of ``docs`` using round-robin source weights. A null source sorts last."""
    sources = docs.select("source", F.isnull("source").alias("is_null")).distinct()
    weight_index = (F.col("number") - 1) % len(WEIGHT_CYCLE)
    weights = with_row_number(sources, "number", ["is_null", "source"]).select(
        "source", F.lit(list(WEIGHT_CYCLE))[weight_index].alias("weight")
    )
    return plan_mix(docs, weights, MIX_BUDGET_RATIO, MAX_COPIES)


def write_and_checksum_tokens(
    docs: DataFrame, root: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to a token store, then read each one back through the index to checksum it.

    The store is created at ``root``, or in the shared scratch folder by default, and its path is
    returned in ``store``. ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = write_tokens(
        docs, root or new_scratch_folder(spark, "tokens"), tokenizer_file, EOS_TOKEN_ID
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        "copy_no",
        F.lit(store.root).alias("store"),
    )
