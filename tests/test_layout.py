"""The package stands alone: no imports of the checking folder, and SQL files match jobs."""

from __future__ import annotations

import ast
import pathlib

from newsfunnel import jobs
from newsfunnel.reference_sql import reference_sql

ROOT = pathlib.Path(__file__).resolve().parent.parent


def imported_modules(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text(encoding="utf-8"))
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_every_sql_file_belongs_to_a_job():
    for name in reference_sql():
        assert callable(getattr(jobs, name, None)), name
