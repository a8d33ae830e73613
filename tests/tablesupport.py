"""Helpers shared by the tests: test-table folders, a DuckDB oracle, row bags.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets is taken from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import decimal
import os
from collections import Counter

import duckdb

from salesmart.schemas import TABLES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples (order ignored)."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)
