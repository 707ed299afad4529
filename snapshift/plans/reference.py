"""Reference SQL, runnable on DuckDB, stating what each job returns.

Each ``sql/<name>.sql`` is written independently of the Spark plans (staged
anti joins and unions instead of stacked aggregates) over views named after
the tables, and serves as a cross-check of the job of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The SQL text for ``name`` with shared fragments expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for frag in SQL_DIR.glob("_*.sql"):
        text = text.replace("@" + frag.stem[1:], frag.read_text().strip())
    return text
