"""Check that the documentation lists every command and query."""

import re
from pathlib import Path

from daytally.commands import COMMANDS
from daytally.queries import get_all_queries

REPO_ROOT = Path(__file__).parents[1]


def test_readme_lists_every_command():
    text = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in COMMANDS if f"`{name}`" not in text] == []


def test_query_catalogue_has_one_row_per_query():
    text = (REPO_ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    documented_queries = re.findall(
        r"^\| `(\w+)` \|", text[text.index("## Runs") :], re.MULTILINE
    )
    assert sorted(documented_queries) == sorted(get_all_queries())
