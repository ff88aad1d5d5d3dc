"""Reports: each composes operators over the declared tables.

Some reports have a reference SQL statement beside their code
(``<report>.sql``), written over the declared table names. It states the
report's result in plain SQL and serves as an independent check of the
Spark plan; :func:`reference_sql` returns it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text of report ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reports_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
