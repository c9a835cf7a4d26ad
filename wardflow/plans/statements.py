"""Independent SQL statements of what the queries return.

Each ``sql/<query>.sql`` file states a query's result in plain SQL over the
raw feeds (one table per feed, under the feed's name).  The test suite runs
them on an embedded engine and compares the answers with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def query_sql() -> dict[str, str]:
    folder = resources.files("wardflow.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
