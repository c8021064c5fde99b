"""Small hand-built source tables for unit tests."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from acctpulse.sources import SCHEMAS


def d(s: str) -> date:
    return date.fromisoformat(s)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def frame(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[table])


def contracts(spark, rows):
    """rows: (contract_id, account_id, start, end, arr, credits)"""
    return frame(
        spark,
        "contracts",
        [(c, a, d(s), d(e), money(arr), cr) for c, a, s, e, arr, cr in rows],
    )


def usage(spark, rows):
    """rows: (log_id, account_id, day, credits[, ingested_at])"""
    out = []
    for r in rows:
        log_id, acc, day, credits = r[:4]
        ing = ts(r[4]) if len(r) > 4 else ts(day + "T12:00:00")
        out.append((log_id, acc, d(day), money(credits), ing))
    return frame(spark, "usage_logs", out)


def accounts(spark, ids, rep="CSM_1", industry="Software"):
    return frame(spark, "accounts", [(i, f"Company {i}", industry, rep) for i in ids])


def health(spark, rows):
    """rows: (colour, account_id, day, credits)"""
    return frame(spark, "health_snapshots", [(c, a, d(day), money(cr)) for c, a, day, cr in rows])


def empty(spark, table: str):
    return spark.createDataFrame([], SCHEMAS[table])
