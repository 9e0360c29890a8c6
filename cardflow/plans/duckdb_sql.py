"""DuckDB statements that state the expected result of a query.

They are an independent formulation of each question over the raw
tables, used to check the Spark jobs: the files in ``sql/`` continue a
shared ``WITH`` list that derives the clean tables and the current
snapshots with DuckDB's own functions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_PRELUDE = "_clean_tables.sql"
_EXTRA = {
    "update_customers": ["_edit_winners.sql"],
    "edit_rejections": ["_edit_winners.sql"],
    "streaming_edit_apply": ["_edit_winners.sql"],
}
# Statements whose WITH list holds a recursive query.
_RECURSIVE = {"customer_identity_clusters"}
# Streaming jobs whose final result equals a batch query's.
_SAME_AS = {
    "incremental_transaction_ingest": "transaction_upsert_merge",
    "streaming_edit_apply": "update_customers",
}


def names() -> list[str]:
    """Query names that have a DuckDB statement."""
    return sorted({p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_")} | set(_SAME_AS))


def statement(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    parts = [(SQL_DIR / _PRELUDE).read_text()]
    parts += [(SQL_DIR / extra).read_text() for extra in _EXTRA.get(name, [])]
    parts.append((SQL_DIR / f"{_SAME_AS.get(name, name)}.sql").read_text())
    return ("WITH RECURSIVE " if name in _RECURSIVE else "WITH ") + "\n".join(parts)
