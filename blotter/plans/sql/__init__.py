"""Reference SQL, one file per query, stating in plain SQL what the query
returns over the views ``code_lines``, ``incident_lines`` and
``incident_archive``. The tests run it in DuckDB and compare results."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every ``.sql`` file in this folder."""
    return {path.stem: path.read_text() for path in sorted(HERE.glob("*.sql"))}
