"""Reference SQL (DuckDB dialect) stating what each query returns.

The files are independent statements of the query semantics, used by the
test-suite to cross-check the Spark operators over the same tables.  A line
``-- include: NAME`` inlines ``NAME.sql`` (shared CTEs such as the baseline
and the flagged view).  Timestamps are read as UTC instants.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str, source: str = "card_txn") -> str:
    """The SQL of ``name``, with includes expanded and the feed table read from ``source``.

    ``-- include: NAME from SOURCE`` inlines a fragment whose feed table is
    the CTE ``SOURCE`` instead of ``card_txn``.
    """
    text = (_HERE / f"{name}.sql").read_text()
    out = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- include:"):
            spec = stripped.split(":", 1)[1].split()
            inner_source = spec[2] if len(spec) == 3 and spec[1] == "from" else source
            out.append(reference_sql(spec[0], inner_source).rstrip().rstrip(";"))
        else:
            out.append(line.replace("FROM card_txn", f"FROM {source}") if source != "card_txn" else line)
    return "\n".join(out)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
