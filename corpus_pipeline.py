"""Build a token store from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. The
first three only filter rows and the fourth resamples them; none of these changes values or the
schema. Null text is treated as empty, and each operator documents its other edge cases. All stages
accept empty input. Configuration is in ``feedclean.llm.recipe``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from feedclean.llm import recipe
from feedclean.llm.corpus import keeping_only_result, saved
from feedclean.llm.decontamination import drop_contaminated
from feedclean.llm.jaccard import drop_near_duplicates
from feedclean.llm.mixing import apply_mix
from feedclean.llm.toxicity import drop_toxic
from feedclean.session import build_session

# Spark config key for the token store directory. A temporary directory is used if unset.
TOKEN_STORE_CONFIG_KEY = "spark.feedclean.tokenStore"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled corpus."""
    return drop_toxic(
        docs, recipe.train_toxicity_model(spark, sf_dir), recipe.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, recipe.find_benchmark_contamination(docs, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, emitting zero to two rows for each."""
    return apply_mix(docs, recipe.build_mix_plan(docs))


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids, then read them back and return each row's location and checksum."""
    return recipe.write_and_checksum_tokens(
        docs, spark.conf.get(TOKEN_STORE_CONFIG_KEY, None)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", store_tokens),
]


@keeping_only_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        docs = saved(stage(docs.sparkSession, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    return _apply_stages(recipe.table(spark, sf_dir, "documents"), sf_dir)


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("store", help="an empty folder for the token store")
    args = parser.parse_args()
    spark = build_session("corpus pipeline", {TOKEN_STORE_CONFIG_KEY: args.store})
    run(spark, args.tables).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
