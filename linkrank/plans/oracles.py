"""SQL statements of what some queries return, for DuckDB over the same
tables registered as views under their names.

Each statement lives in a ``.sql`` file beside the job code, named after the
query it states.  Queries whose result SQL cannot state (decoding, URL
parsing, iteration counts left to the engine) have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL text}`` for every ``.sql`` file of the plans."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
