"""Tests that surrogate keys stay stable and pin-tag links stay current across failures and retries.

The small inputs are synthetic.
"""

import pytest

from feedclean.jobs.warehouse import Warehouse
from feedclean.plans.serving.queries import warehouse_load
from feedclean.plans.sql import render_sql
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.failures import FlakySink
from tests.rows import RECORD_SCHEMA, make_df, record

_TWO_LOADS_EXPECTED_SQL = f"""
WITH early AS (
  SELECT unique_id, {render_sql("tags")} AS tags FROM usable WHERE ingest_ts < '2024-01-01'
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ingest_ts DESC, seq DESC) = 1
)
SELECT unique_id, tag, if(unique_id IN (SELECT unique_id FROM early), 1, 2),
       CASE WHEN tag IN (SELECT unnest(tags) FROM early) THEN 1 WHEN tag IS NOT NULL THEN 2 END,
       pins.category, follower_count
FROM pins LEFT JOIN uses USING (unique_id)
"""


def test_warehouse_load_assigns_unique_surrogate_keys_to_pins_and_tags(
    spark, capture_dir
):
    result = warehouse_load(spark, capture_dir)
    views = {"usable": "usable_records", "pins": "pin_latest_state", "uses": "tag_uses"}
    expected = run_sql(capture_dir, _TWO_LOADS_EXPECTED_SQL, **views)
    assert_same_rows(collect_rows(result.drop("pin_key", "tag_key")), expected)
    for natural_col, surrogate_col in (("unique_id", "pin_key"), ("tag", "tag_key")):
        natural_keys, surrogate_keys = zip(
            *set(collect_rows(result.select(natural_col, surrogate_col).dropna("all"))),
            strict=True,
        )
        assert (
            len(natural_keys)
            == len(set(natural_keys))
            == len(set(surrogate_keys) - {None})
        )


def test_failed_load_preserves_surrogate_keys_and_referential_integrity(
    spark, new_table, any_table
):
    def make_records(**tags_by_pin):
        return make_df(
            spark,
            RECORD_SCHEMA,
            (
                record(1, unique_id=pin_id, tag_list=tags)
                for pin_id, tags in tags_by_pin.items()
            ),
        )

    def collect_tagged_pins():
        columns = ["unique_id", "pin_key", "pin_load", "tag", "tag_key", "tag_load"]
        return collect_rows(warehouse.tagged_pins().select(*columns))

    warehouse = Warehouse(new_table(), FlakySink(new_table()), any_table)
    warehouse.load(make_records(m="red,old", z="Red"), 1)
    second_batch = make_records(a="new", m="new,red", z=None)
    warehouse.tags.fails_next = True
    with pytest.raises(ConnectionError):
        warehouse.load(second_batch, 2)
    assert (
        warehouse.tagged_pins().dropna(subset="tag").count()
        == any_table.read().count()
        == 3
    )

    expected = [
        ("a", 3, 2, "new", 3, 2),
        ("m", 1, 1, "new", 3, 2),
        ("m", 1, 1, "red", 2, 1),
    ]
    for _ in range(2):
        warehouse.load(second_batch, 2)
        assert_same_rows(
            collect_tagged_pins(), [*expected, ("z", 2, 1, None, None, None)]
        )
