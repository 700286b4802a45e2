"""Reference SQL (DuckDB dialect) stating what a query returns, over the
input tables registered as views under their own names.

Each ``<query>.sql`` file computes the same result as the Spark job of that
name, written independently and directly from the tables; tests compare
the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Queries whose result carries the time of the load that produced it; their
# SQL fixes every other column and is compared without that column.
LOAD_TIME_COLUMNS = {
    "ingest_order_batches": "ingested_at",
    "build_sales_reps": "ingested_at",
    "build_orders": "ingested_at",
    "build_line_items": "ingested_at",
    "stream_orders": "ingested_at",
    "stream_line_items": "ingested_at",
}


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    """The SQL of ``name``; ``{fragment}`` names a shared ``_fragment.sql``."""
    text = (_HERE / f"{name}.sql").read_text()
    for frag in _HERE.glob("_*.sql"):
        key = "{" + frag.stem[1:] + "}"
        if key in text:
            text = text.replace(key, frag.read_text().strip())
    return text


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}


def checkable_sql() -> dict[str, str]:
    """SQL of the queries whose every column can be stated in advance."""
    return {n: load(n) for n in names() if n not in LOAD_TIME_COLUMNS}
