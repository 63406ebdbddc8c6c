"""Tests that the documentation stays in sync with the code."""

import re
import shlex
from pathlib import Path

from matinee.cli import build_parser
from matinee.queries.catalog import QUERIES
from tests.helpers import parse_query_docs


def test_every_query_is_documented_with_its_summary():
    documented_summaries = {
        name: summary for name, (summary, _) in parse_query_docs().items()
    }
    assert documented_summaries == {
        name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()
    }


def test_readme_commands_are_valid():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    commands = re.findall(r"^matinee (.*)$", readme, re.MULTILINE)
    assert commands
    for command in commands:
        build_parser().parse_args(shlex.split(command))
