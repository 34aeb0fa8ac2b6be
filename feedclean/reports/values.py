"""Data quality reports on the completeness and validity of field values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean import rules
from feedclean.functions.fields import digest, is_image_url, concat_matching_names
from feedclean.operators.cleaning import clean_projection, clean_records
from feedclean.schema import CLEAN_COLUMNS
from feedclean.sources.archive import with_archive_day

_UUID_PATTERN = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_DIGEST_BYTES = 32


def missing_value_rates(records: DataFrame) -> DataFrame:
    """Report how often each field is null, a placeholder or blank, per day and category."""
    group_cols = ("archive_day", "category")
    state_cols = [
        F.when(F.isnull(name), "null")
        .when(F.col(name) == placeholder, "placeholder")
        .when(F.trim(name) == "", "blank")
        .alias(name)
        for name, placeholder in rules.PLACEHOLDERS.items()
    ]
    count_aliases = {
        state: f"{state}_total" for state in ("null", "placeholder", "blank")
    }
    field_counts = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("record_total"),
            *(
                F.count_if(F.col(name) == state).alias(alias)
                for state, alias in count_aliases.items()
            ),
        )
        for name in rules.PLACEHOLDERS
    ]
    missing_count = F.col("null_total") + F.col("placeholder_total")
    return (
        with_archive_day(records)
        .select("seq", *group_cols, *state_cols)
        .distinct()
        .groupBy(*group_cols)
        .agg(F.array(*field_counts).alias("tallies"))
        .select(*group_cols, F.inline("tallies"))
        .withColumn("missing_rate", missing_count / F.col("record_total"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count and string length statistics.

    Long values are compared by digest to avoid shuffling long strings.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted_df = df.select(
        *(F.col(name).cast("string") for name in df.columns)
    ).unpivot([], df.columns, "field_name", "value")
    is_long = F.octet_length("value") >= _DIGEST_BYTES
    value_counts_df = unpivoted_df.groupBy(
        "field_name",
        F.when(is_long, digest(["value"]))
        .otherwise(F.col("value").cast("binary"))
        .alias("value"),
        F.when(F.col("field_name").isin(string_cols), F.length("value")).alias(
            "length"
        ),
    ).agg(F.count("*").alias("rows"))

    # Add a zero-count row per column so that it is reported even if the table is empty.
    zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("field_name"), F.lit(0).alias("rows")
    )
    row_count, length = F.col("rows"), F.col("length")
    string_count = F.sum(F.when(F.isnotnull(length), row_count))
    return (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.sum(row_count).alias("row_total"),
            F.sum(F.when(F.isnull("value"), row_count).otherwise(0)).alias(
                "null_total"
            ),
            F.count("value").alias("distinct_total"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            (F.sum(length * row_count) / string_count).alias("mean_length"),
        )
    )


def column_profile(records: DataFrame) -> DataFrame:
    """Run ``profile_columns`` on the output columns at the ``raw`` and ``clean`` stages."""
    raw_profile_df = profile_columns(records.select(*CLEAN_COLUMNS))
    clean_profile_df = profile_columns(clean_records(records))
    return raw_profile_df.select(F.lit("raw").alias("stage"), "*").unionByName(
        clean_profile_df.select(F.lit("clean").alias("stage"), "*")
    )


def category_spellings(records: DataFrame) -> DataFrame:
    """Find categories that differ from a more common one only in case, spaces, ``-`` and ``_``.

    ``usual_spelling`` is the variant with the most records. Ties go to the one that sorts first.
    """
    normalized_category = F.trim(F.regexp_replace(F.lower("category"), "[ _-]+", " "))
    spellings_df = (
        records.groupBy("category")
        .agg(F.count_distinct("seq").alias("record_total"))
        .withColumn("folded", normalized_category)
    )
    most_common = F.min(F.struct(-F.col("record_total"), "category"))["category"]
    canonical_df = spellings_df.groupBy("folded").agg(
        most_common.alias("usual_spelling"), F.max("record_total").alias("usual_total")
    )
    return (
        spellings_df.join(canonical_df, "folded")
        .where(F.col("category") != F.col("usual_spelling"))
        .drop("folded")
    )


def failed_consistency_checks(records: DataFrame) -> DataFrame:
    """Return one row for each consistency check that a clean record fails."""
    image_src = F.col("image_src")
    category_suffix = F.concat(F.lit("/"), "category")
    failed_checks = concat_matching_names(
        {
            "id_form": ~F.col("unique_id").rlike(_UUID_PATTERN),
            "media_type": ~F.col("is_image_or_video").isin(*rules.MEDIA_TYPES),
            "image_address": ~is_image_url(image_src),
            "download_without_image": F.col("downloaded") & F.isnull(image_src),
            "save_folder": ~F.col("save_location").endswith(category_suffix),
        }
    )
    return (
        clean_projection(records, "unique_id", failed_checks.alias("failed"))
        .where(F.col("failed") != "")
        .select(
            "seq", "unique_id", F.explode(F.split("failed", ",")).alias("check_name")
        )
    )
