"""Tests that the query list in the documentation is in sync with the code."""

import re
from pathlib import Path

from tests.support import run_sql
from trailgauge.plans import catalog

QUERY_DOCS_TEXT = (
    Path(__file__).resolve().parents[1] / "docs" / "queries.md"
).read_text(encoding="utf-8")
QUERY_DOCS_ROWS = re.findall(
    r"^\| `(\w+)` \| (.*) \| (.*) \|$", QUERY_DOCS_TEXT, re.MULTILINE
)


def test_docs_list_every_query_with_description():
    assert {name: description for name, description, _ in QUERY_DOCS_ROWS} == {
        name: query.__doc__ for name, query in catalog.list_queries().items()
    }


def test_documented_columns_match_reference_sql(empty_dir):
    for name, _, columns in QUERY_DOCS_ROWS:
        if catalog.has_reference_sql(name):
            assert (
                columns.split(", ")
                == run_sql(empty_dir, catalog.get_reference_sql(name)).column_names
            ), name
