"""Comparing a query's DataFrame with the same result computed by DuckDB.

The ``.sql`` files in ``plans/sql`` state what a query returns, over the
Parquet tables registered as views under their names.  ``compare`` runs
both sides and reports the first difference, ignoring row order and
allowing for the last bits of floating-point sums.
"""

from __future__ import annotations

import math
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def read_sql(name: str, folder: Path = SQL_DIR) -> str:
    """The DuckDB SQL of a query."""
    return (folder / f"{name}.sql").read_text()


def duckdb_rows(data_folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over every ``*.parquet`` table of a folder."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(data_folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return ("s", v.isoformat() if not hasattr(v, "tzinfo") or v.tzinfo is None
                else v.astimezone().replace(tzinfo=None).isoformat())
    return ("s", v)


def _key(row):
    return tuple((t, "" if t == "f" else (repr(x) if x is not None else "")) for t, x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a[0] != b[0]:
        return a == b
    if a[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel, abs_tol) for p, q in zip(a[1], b[1]))
    return a[1] == b[1]


def same_rows(left: list[tuple], right: list[tuple], rel=1e-9, abs_tol=1e-9) -> str | None:
    """None if the two row multisets match, else a description of a difference."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=lambda r: (_key(r), repr(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=lambda r: (_key(r), repr(r)))
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)):
            return f"first difference: {x} vs {y}"
    return None


def compare(df, data_folder: str, sql: str, rel=1e-9, abs_tol=1e-9) -> str | None:
    """Compare a Spark DataFrame with DuckDB's result of ``sql`` (None when equal)."""
    cols, expected = duckdb_rows(data_folder, sql)
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    return same_rows(got, expected, rel, abs_tol)
