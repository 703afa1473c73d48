"""Reference SQL for queries whose result SQL can state exactly.

Each query's SQL lives in a ``.sql`` file beside the operator code that
implements it (``sparkrisk/operators/<query>.sql``). The SQL runs in DuckDB over
views named after the source tables and is used by the test-suite to check the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).parent / "operators", Path(__file__).parent / "plans",
            Path(__file__).parent / "sources",
            Path(__file__).parent / "streaming"]


def reference_sql() -> dict[str, str]:
    out = {}
    for d in SQL_DIRS:
        for f in sorted(d.glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
