"""Expected-result SQL (DuckDB dialect) stating what the ready-made runs return.

One file per run in ``sql/``, named after it, over the same tables registered
as views under their names.  Tests compare each run with its file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
