"""Every query with DuckDB SQL equals DuckDB's answer over the same tables."""

from __future__ import annotations

import os

import pytest

from linkrank.plans import catalog
from linkrank.plans.oracle import SQL_DIR, compare

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    df = getattr(catalog, name)(spark, data)
    diff = compare(df, data, (SQL_DIR / f"{name}.sql").read_text())
    assert diff is None, diff
