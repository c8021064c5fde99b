"""Rows of Spark and DuckDB results in comparable form, and the folders of test tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import pytest


def data_dir(name: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test table sets")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {path}")
    return path


def duck(folder: str):
    import duckdb

    from acctpulse.sources import SCHEMAS

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SCHEMAS:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())


def assert_same_rows(got: list[tuple], want: list[tuple], name: str = "") -> None:
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"{name}: row {i} differs\n got  {g}\n want {w}"
