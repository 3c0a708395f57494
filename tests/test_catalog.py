"""Tests for the catalog of named queries."""

import re
from pathlib import Path

from tillhouse.queries.catalog import QUERIES


def test_readme_lists_every_query_with_summary():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    _, query_section = readme.split("## All named queries")
    summaries = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", query_section, re.MULTILINE)
    )
    assert summaries == {
        name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()
    }
