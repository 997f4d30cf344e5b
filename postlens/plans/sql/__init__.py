"""Reference SQL (DuckDB dialect) for the jobs' demo parameters, used to test them.

Each file states what one job returns over the input tables registered as
views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every job that has a ``.sql`` file here."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
