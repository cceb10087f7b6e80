"""Tests that the documentation stays in sync with the registered jobs."""

import re
from pathlib import Path

import pytest

from revpulse.crosscheck import has_statement, load_statement
from revpulse.jobs import JOBS
from tests.comparison import query

ROOT = Path(__file__).resolve().parents[1]


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}`" not in readme] == []


@pytest.mark.parametrize("name", JOBS)
def test_documented_columns_match_output_schema(spark, empty, name):
    results_doc = (ROOT / "docs" / "results.md").read_text(encoding="utf-8")
    (documented,) = re.findall(
        rf"^\| `{name}` \|.*\| (.*) \|$", results_doc, re.MULTILINE
    )
    columns = (
        query(empty, load_statement(name)).column_names
        if has_statement(name)
        else JOBS[name](spark, empty).columns
    )
    assert documented.split(", ") == columns
