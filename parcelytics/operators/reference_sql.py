"""DuckDB statements that state independently what each query with a fixed answer returns.

They run over the same tables registered as views under their table names and serve as
the reference the Spark queries are tested against.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, one per ``sql/<name>.sql`` file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
