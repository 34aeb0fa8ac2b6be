"""Test that the documentation lists every command and plan."""

import re
from pathlib import Path

from feedclean.commands import COMMANDS
from feedclean.plans import all_plans


def _extract_documented_names(doc_path):
    text = (Path(__file__).parents[1] / doc_path).read_text(encoding="utf-8")
    return set(re.findall(r"`([\w-]+)`", text))


def test_readme_lists_all_commands():
    assert COMMANDS.keys() <= _extract_documented_names("README.md")


def test_plan_docs_list_all_plans():
    assert all_plans().keys() <= _extract_documented_names("docs/plans.md")
