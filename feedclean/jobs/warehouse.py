"""Pin, tag and bridge tables with surrogate keys that are stable across loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedclean.functions.text import tags_of
from feedclean.operators.joins import join_lookup
from feedclean.operators.ordered import with_row_number
from feedclean.operators.pins import latest_pins
from feedclean.schema import CLEAN_COLUMNS, CLEAN_TYPES, to_ddl
from feedclean.sources.tables import IS_DELETED, Table
from feedclean.workspace import materialize, short_lived_steps

_BRIDGE_KEYS = ["pin_key", "tag_key"]


def _assign_surrogate_keys(
    natural_keys: DataFrame, existing: DataFrame, key_col: str
) -> DataFrame:
    """Assign keys above the current maximum to new ``natural_keys``, which must be distinct."""
    max_key = existing.agg(F.max(key_col)).first()[0] or 0
    numbered = with_row_number(
        natural_keys.join(existing, natural_keys.columns, "left_anti"),
        key_col,
        natural_keys.columns,
    )
    return numbered.select(
        (F.col(key_col) + max_key).alias(key_col), *natural_keys.columns
    )


@dataclass(frozen=True)
class Warehouse:
    """Pin and tag tables, and the bridge table that links them.

    Pins and tags are never deleted, so keys are never reused. Concurrent loads are not supported.
    """

    pins: Table
    tags: Table
    links: Table

    def load(self, records: DataFrame, load_no: int) -> None:
        """Upsert the latest version of each pin in ``records``, writing only changed rows.

        Links are written last to preserve referential integrity. Each step compares against the
        stored data and is idempotent, so an interrupted load can be completed by rerunning it.
        """
        with short_lived_steps(records.sparkSession):
            self._create()
            pins = self._load_pins(materialize(latest_pins(records)), load_no)
            pin_tags = pins.select(
                "pin_key", F.explode(tags_of("tag_list")).alias("tag")
            )
            new_tags = _assign_surrogate_keys(
                pin_tags.select("tag").distinct(), self.tags.read(), "tag_key"
            )
            self.tags.append(new_tags.withColumn("tag_load", F.lit(load_no)))
            self._load_links(
                pins,
                join_lookup(pin_tags, self.tags.read(), "tag").select(*_BRIDGE_KEYS),
            )

    def tagged_pins(self) -> DataFrame:
        """Join the three tables into one row per pin and tag, or one row for an untagged pin."""
        links = join_lookup(self.links.read(), self.tags.read(), "tag_key")
        return self.pins.read().join(links, "pin_key", "left")

    def _create(self) -> None:
        self.pins.create(
            StructType.fromDDL(f"pin_key bigint, pin_load int, {to_ddl(CLEAN_TYPES)}")
        )
        self.tags.create(StructType.fromDDL("tag_key bigint, tag string, tag_load int"))
        self.links.create(StructType.fromDDL("pin_key bigint, tag_key bigint"))

    def _load_pins(self, latest: DataFrame, load_no: int) -> DataFrame:
        existing = self.pins.read()
        values = F.struct(*CLEAN_COLUMNS)
        previous = existing.select(
            "pin_key", "unique_id", "pin_load", values.alias("before")
        )
        new_keys = _assign_surrogate_keys(
            latest.select("unique_id"), existing, "pin_key"
        )
        all_keys = previous.unionByName(
            new_keys.withColumn("pin_load", F.lit(load_no)), True
        )
        pins = materialize(
            latest.join(all_keys, "unique_id")
            .withColumn("differs", ~values.eqNullSafe(F.col("before")))
            .drop("before")
        )
        self.pins.upsert(pins.where("differs").select(*existing.columns), ["pin_key"])
        return pins

    def _load_links(self, pins: DataFrame, desired_links: DataFrame) -> None:
        existing_links = self.links.read().join(pins, "pin_key", "left_semi")
        combined = desired_links.withColumn(IS_DELETED, F.lit(False)).unionByName(
            existing_links.withColumn(IS_DELETED, F.lit(True))
        )
        agg_exprs = F.max(IS_DELETED).alias(IS_DELETED), F.count("*").alias("sides")
        self.links.upsert(
            combined.groupBy(*_BRIDGE_KEYS)
            .agg(*agg_exprs)
            .where("sides = 1")
            .drop("sides"),
            _BRIDGE_KEYS,
        )
