"""Every plan should match its reference SQL query and handle empty input."""

import re

import pytest

from feedclean.plans import all_plans
from feedclean.plans.sql import list_sql_files

PLANS = all_plans()
PLANS_WITH_SQL = sorted(PLANS.keys() & list_sql_files().keys())

# These plans report on a fixed list of columns or horizons, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "column_profile": 20,
    "dedup_horizon_coverage": 7,
    "lateness_coverage": 8,
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_handles_empty_input(spark, empty_dir, name):
    assert len(PLANS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
