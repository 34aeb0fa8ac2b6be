"""JSON payload reports: rejected requests, schema drift and schema inference."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedclean.functions.object_keys import OBJECT_SUFFIX
from feedclean.functions.times import utc_day
from feedclean.operators.json_objects import json_kind, with_json_map
from feedclean.operators.messages import parse_json
from feedclean.operators.ordered import with_next_event, with_row_number
from feedclean.operators.validation import validate_records, with_failure_reasons
from feedclean.schema import INTEGER_FIELDS, FIELD_TYPES
from feedclean.workspace import materialize


def reject_reasons_daily(requests: DataFrame) -> DataFrame:
    """Count rejections per day, field and reason, with their share of the day's requests."""
    reason_counts_df = (
        with_failure_reasons(requests)
        .groupBy(
            utc_day("received_ts").alias("request_day"),
            F.map_entries("reasons").alias("all"),
        )
        .agg(F.count("*").alias("requests"))
        .withColumn(
            "day_total", F.sum("requests").over(Window.partitionBy("request_day"))
        )
    )
    return (
        reason_counts_df.select("*", F.inline("all").alias("field_name", "reason"))
        .where(F.isnotnull("reason"))
        .groupBy("request_day", "field_name", "reason")
        .agg(
            F.sum("requests").alias("request_total"),
            (F.sum("requests") / F.max("day_total")).alias("day_share"),
        )
    )


def rejected_request_outcomes(requests: DataFrame) -> DataFrame:
    """Classify each rejected request's pin as ``resent``, ``lost`` or ``unknown``.

    A pin was resent if a request for it was accepted at the same time or later; ``accepted_ts`` is
    the earliest such time. The outcome is unknown if no id can be parsed from the rejected body.
    """
    is_accepted = F.col("accepted")
    validated_df = validate_records(requests).withColumn(
        "body", F.when(~is_accepted, F.col("body"))
    )
    output_cols = ["request_id", "unique_id", "received_ts", "failed_fields"]
    results_df = materialize(
        parse_json(validated_df, "body", ["unique_id"])
        .withColumn("unique_id", F.coalesce("unique_id", "record.unique_id"))
        .select(*output_cols, is_accepted)
    )
    rejected_df = results_df.where(~is_accepted).select(*output_cols)
    has_id = F.isnotnull("unique_id")
    accepted_df = results_df.where(is_accepted).withColumnRenamed(
        "received_ts", "event_ts"
    )
    next_accepted_df = with_next_event(
        rejected_df.where(has_id),
        accepted_df,
        "unique_id",
        F.col("received_ts"),
        "request_id",
    )
    outcome = (
        F.when(~has_id, "unknown")
        .when(F.isnull("event_ts"), "lost")
        .otherwise("resent")
    )
    return next_accepted_df.unionByName(
        rejected_df.where(~has_id), allowMissingColumns=True
    ).select(
        *output_cols, outcome.alias("outcome"), F.col("event_ts").alias("accepted_ts")
    )


def _explode_json_fields(df: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per top-level field, with its ``name`` and ``variant_type``."""
    return (
        with_json_map(df, "members", F.col("body"), "variant")
        .select("*", F.explode("members").alias("name", "value"))
        .withColumn("variant_type", F.schema_of_variant("value"))
    )


def schema_drift(requests: DataFrame) -> DataFrame:
    """Report each observed field and JSON type, when it was seen, and whether it is expected."""
    field_name = F.col("member_name")
    expected_kind = F.when(field_name.isin(*INTEGER_FIELDS), "number").otherwise(
        "string"
    )
    finding = (
        F.when(~field_name.isin(*FIELD_TYPES), "unknown_member")
        .when(F.col("json_kind") == expected_kind, "expected")
        .otherwise("other_kind")
    )
    return (
        _explode_json_fields(requests)
        .groupBy(
            F.col("name").alias("member_name"),
            json_kind(F.col("variant_type")).alias("json_kind"),
        )
        .agg(
            F.count("*").alias("request_total"),
            F.min("received_ts").alias("first_ts"),
            F.max("received_ts").alias("last_ts"),
        )
        .withColumn("finding", finding)
    )


def infer_schema(objects: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each field in the archive's JSON objects."""
    # A variant does not distinguish a very large integer from a fractional number; raw text does.
    has_large_number = F.col("body").rlike("[0-9]{19}")
    bodies_df = objects.where(F.col("object_key").endswith(OBJECT_SUFFIX))
    raw_values_df = with_json_map(
        bodies_df, "spelled", F.when(has_large_number, F.col("body")), "string"
    )

    kind = F.col("kind")
    value_type = (
        F.when(kind == "object", "struct")
        .when(kind != "number", F.nullif(kind, F.lit("null")))
        .when(F.col("variant_type") == "BIGINT", "bigint")
        .when(
            F.try_element_at("spelled", F.col("name")).rlike(r"\A-?[0-9]+\z"), "decimal"
        )
        .otherwise("double")
    )
    types = F.collect_set("value_type")
    is_numeric = (
        F.size(F.array_except(types, F.lit(["bigint", "decimal", "double"]))) == 0
    )
    common_type = (
        F.when(F.size(types) == 1, F.get(types, 0))
        .when(is_numeric & F.array_contains(types, "double"), "double")
        .when(is_numeric & F.array_contains(types, "decimal"), "decimal")
        .otherwise("string")
    )
    fields_df = (
        _explode_json_fields(raw_values_df)
        .withColumn("kind", json_kind(F.col("variant_type")))
        .select(F.col("name").alias("field_name"), value_type.alias("value_type"))
        .distinct()
        .groupBy("field_name")
        .agg(common_type.alias("inferred_type"))
    )
    numbered_df = with_row_number(fields_df, "field_no", ["field_name"])
    return numbered_df.withColumn("field_no", F.col("field_no").cast("int"))
