"""SQL (DuckDB dialect) stating what a job returns, one file per job.

Each file reads the tables as views named after them (``search_log``,
``model_scores``, ...). The tests run these files with DuckDB and compare the
Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """Job name to the SQL of its expected result, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
