"""Reference SQL (DuckDB dialect) stating what the jobs return at their default parameters.

Each `<name>.sql` file sits beside the code of the job it describes and
reads views named after the tables (stories, articles, article_events,
catalog_fetches).  Tests run it in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("newsfunnel.operators", "newsfunnel.plans", "newsfunnel.sources", "newsfunnel.streaming")


def reference_sql() -> dict[str, str]:
    """{job name: SQL text} for every job that has reference SQL."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(found.items()))
