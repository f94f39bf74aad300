"""Reference SQL: plain DuckDB statements that state what some reports return.

They run over the same tables registered as views under their own names and
serve as independent checks of the Spark operators. Shared fragments
(``_kept.sql``, ``_current_authors.sql``, ``_statuses.sql``) are spliced in
where a statement names them as ``{kept}``, ``{current_authors}`` or ``{statuses}``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = ("kept", "current_authors", "statuses")


def names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The reference statement for report ``name``, fragments spliced in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for frag in FRAGMENTS:
        token = "{" + frag + "}"
        if token in text:
            text = text.replace(token, (SQL_DIR / f"_{frag}.sql").read_text().strip())
    return text
