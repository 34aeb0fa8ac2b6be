"""Discover placeholders missing from the rule table and audit the effect of each rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedclean.functions.fields import is_sparse
from feedclean.operators.cleaning import is_valid_rule, null_listed_placeholders
from feedclean.operators.joins import join_lookup
from feedclean.rules import CONTENT_FIELDS, MIN_CONTENT_FIELDS
from feedclean.schema import STRING_FIELDS
from feedclean.workspace import materialize

FREE_TEXT_FIELDS = ("title", "description", "tag_list", "image_src")


def discover_placeholders(
    records: DataFrame,
    rule_table: DataFrame,
    min_pins: int = 3,
    min_share: float = 0.001,
) -> DataFrame:
    """Find field values shared by unusually many pins and flag those listed in the rule table.

    The first pass counts by hash, which can only overcount. Only the text for candidate hashes is
    then shuffled and counted exactly.
    """
    value_cols = ["field_name", "field_value"]
    unpivoted_df = (
        records.unpivot("unique_id", list(FREE_TEXT_FIELDS), *value_cols)
        .where(F.isnotnull("field_value"))
        .withColumn("hash", F.xxhash64(*value_cols))
    )
    total_pins = records.select("unique_id").distinct().count()

    def find_frequent_keys(df: DataFrame, keys: list[str]) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.count_distinct("unique_id").alias("pin_total"))
            .withColumn("pin_share", F.col("pin_total") / total_pins)
            .where((F.col("pin_total") >= min_pins) & (F.col("pin_share") >= min_share))
        )

    candidate_hashes_df = materialize(
        find_frequent_keys(unpivoted_df, ["hash"]).select("hash")
    )
    candidates_df = join_lookup(unpivoted_df, candidate_hashes_df, "hash", "left_semi")
    listed_df = rule_table.select(
        "field_name",
        F.col("placeholder").alias("field_value"),
        F.lit(True).alias("is_listed"),
    )
    frequent_df = find_frequent_keys(candidates_df, value_cols).join(
        listed_df.distinct(), value_cols, "left"
    )
    return frequent_df.fillna({"is_listed": False})


def audit_rules(records: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Classify each distinct rule as ``active``, ``unused`` or ``ignored`` (malformed).

    ``record_total`` counts the records that a rule changes, and ``dropped_total`` counts the sparse
    records among them that would be kept without it.
    """
    rule_keys = ["field_name", "placeholder"]
    lacks_one_field = is_sparse() & ~is_sparse(minimum=MIN_CONTENT_FIELDS - 1)

    def build_rule_match(name: str) -> Column:
        raw_value = F.col(f"sent.{name}")
        causes_drop = (lacks_one_field & F.lit(name in CONTENT_FIELDS)).alias("drops")
        rule_match = F.struct(
            F.lit(name).alias("field_name"), raw_value.alias("placeholder"), causes_drop
        )
        return F.when(F.isnull(name) & F.isnotnull(raw_value), rule_match)

    rule_stats_df = (
        null_listed_placeholders(
            records.withColumn("sent", F.struct(*STRING_FIELDS)), rule_table
        )
        .select(
            "seq",
            F.inline(F.array_compact(F.array(*map(build_rule_match, STRING_FIELDS)))),
        )
        .distinct()
        .groupBy(*rule_keys)
        .agg(
            F.count("*").alias("record_total"),
            F.count_if("drops").alias("dropped_total"),
        )
    )
    finding = F.when(~is_valid_rule(), "ignored").when(
        F.col("record_total") == 0, "unused"
    )
    return (
        rule_table.groupBy(*rule_keys)
        .agg(F.count("*").alias("listed_total"))
        .join(rule_stats_df, rule_keys, "left")
        .fillna({"record_total": 0, "dropped_total": 0})
        .withColumn("finding", finding.otherwise("active"))
    )
