"""The monthly-consumption stream and the usage-table merge.

Both are checked against batch results: the stream, stopped and restarted from its
checkpoint with late rows in between, must equal the batch monthly consumption; the
merge must be idempotent under replays and keep the latest arrival per log id.
"""

from __future__ import annotations

import os
import tempfile
from datetime import date
from decimal import Decimal

import frames as fr
from acctpulse import HealthConfig
from acctpulse.operators import staging
from acctpulse.sources import SCHEMAS
from acctpulse.streaming import current_monthly_consumption, start_monthly_consumption
from acctpulse.streaming.upsert import UsageTable, latest_per_log_id, start_usage_upsert

CFG = HealthConfig()


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def deliver(df, folder: str, n: int) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"delivery={n:04d}"))


def run_stream(spark, src, accounts, out, ckpt):
    stream = spark.readStream.schema(SCHEMAS["usage_logs"]).option("maxFilesPerTrigger", 1).parquet(src)
    q = start_monthly_consumption(stream, accounts, out, ckpt, CFG, trigger={"availableNow": True})
    q.awaitTermination()


def test_stream_with_restart_and_late_rows_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="acctpulse-test-stream-")
    src, out, ckpt = (os.path.join(work, p) for p in ("in", "out", "ckpt"))
    accounts = fr.accounts(spark, ["A", "B"])
    first = fr.usage(
        spark,
        [
            ("L1", "A", "2025-01-03", 10),
            ("L2", "A", "2025-01-03", 5),
            ("L3", "B", "2025-01-31", 2.5),
            ("L4", "GHOST_1", "2025-01-04", 99),
            ("L5", None, "2025-01-04", 99),
        ],
    )
    second = fr.usage(
        spark,
        [
            ("L6", "A", "2025-02-01", 1),
            ("L7", "B", "2025-03-15", 4),
            ("L8", "A", "2026-01-02", 50),
        ],
    )
    # Arrives after February's rows but is dated in January.
    late = fr.usage(spark, [("L9", "A", "2025-01-20", 7, "2025-03-01T00:00:00"), ("L10", "B", "2025-01-31", 0.5)])

    deliver(first, src, 0)
    run_stream(spark, src, accounts, out, ckpt)
    deliver(second, src, 1)
    deliver(late, src, 2)
    run_stream(spark, src, accounts, out, ckpt)

    got = current_monthly_consumption(spark, out)
    want = staging.monthly_consumption(first.unionByName(second).unionByName(late), accounts, CFG)
    cols = ["account_id", "month_start", "actual_credits_consumed", "active_days"]
    assert rows_of(got, cols) == rows_of(want, cols)
    assert ("A", date(2025, 1, 1), Decimal("22.00"), 2) in rows_of(got, cols)


def usage_rows(spark, rows):
    return fr.usage(spark, rows)


def test_latest_arrival_wins_and_ties_keep_the_stored_row(spark):
    stored = usage_rows(spark, [("L1", "A", "2025-01-01", 1, "2025-01-02T00:00:00"), ("L2", "A", "2025-01-01", 2, "2025-01-02T00:00:00")])
    delivery = usage_rows(
        spark,
        [
            ("L1", "A", "2025-01-01", 10, "2025-01-05T00:00:00"),
            ("L2", "A", "2025-01-01", 20, "2025-01-02T00:00:00"),
            ("L3", "B", "2025-01-01", 3, "2025-01-02T00:00:00"),
            ("L3", "B", "2025-01-01", 4, "2025-01-03T00:00:00"),
        ],
    )
    got = rows_of(latest_per_log_id(stored, delivery), ["log_id", "compute_credits_consumed"])
    assert got == [("L1", Decimal("10.00")), ("L2", Decimal("2.00")), ("L3", Decimal("4.00"))]


def test_merge_is_idempotent_and_split_deliveries_equal_one(spark):
    rows = [(f"L{i}", "A" if i % 3 else "B", f"2025-0{1 + i % 9}-0{1 + i % 7}", i, f"2025-10-0{1 + i % 5}T00:00:00") for i in range(40)]
    rows += [("L1", "A", "2025-02-02", 100, "2025-11-01T00:00:00"), ("L2", "A", "2025-02-02", 200, "2025-09-01T00:00:00")]
    whole = usage_rows(spark, rows)
    part1, part2 = usage_rows(spark, rows[:25]), usage_rows(spark, rows[25:])

    one = UsageTable(spark, tempfile.mkdtemp(prefix="acctpulse-test-upsert-"))
    one.merge(whole)

    split = UsageTable(spark, tempfile.mkdtemp(prefix="acctpulse-test-upsert-"))
    split.merge(part1)
    split.merge(part2)
    split.merge(part2)
    split.merge(part1)

    cols = ["log_id", "account_id", "date", "compute_credits_consumed", "ingested_at"]
    assert rows_of(one.current(), cols) == rows_of(split.current(), cols)
    assert one.current().count() == 40
    got = dict(rows_of(split.current(), ["log_id", "compute_credits_consumed"]))
    assert got["L1"] == Decimal("100.00")
    assert got["L2"] == Decimal("2.00")


def test_streamed_deliveries_merge_exactly_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="acctpulse-test-upsert-stream-")
    src, ckpt = os.path.join(work, "in"), os.path.join(work, "ckpt")
    table = UsageTable(spark, os.path.join(work, "table"))
    a = usage_rows(spark, [("L1", "A", "2025-01-01", 1), ("L2", "A", "2025-01-02", 2)])
    b = usage_rows(spark, [("L2", "A", "2025-01-02", 5, "2025-02-01T00:00:00"), ("L3", "B", "2025-01-03", 3)])

    def run():
        stream = spark.readStream.schema(SCHEMAS["usage_logs"]).option("maxFilesPerTrigger", 1).parquet(src)
        start_usage_upsert(stream, table, ckpt, trigger={"availableNow": True}).awaitTermination()

    table.merge(usage_rows(spark, [("L0", "A", "2025-01-01", 7)]))
    deliver(a, src, 0)
    run()
    deliver(b, src, 1)
    run()
    run()
    got = rows_of(table.current(), ["log_id", "compute_credits_consumed"])
    assert got == [("L0", Decimal("7.00")), ("L1", Decimal("1.00")), ("L2", Decimal("5.00")), ("L3", Decimal("3.00"))]


def test_any_number_of_deliveries_gives_one_current_row_each(spark):
    table = UsageTable(spark, os.path.join(tempfile.mkdtemp(prefix="acctpulse-test-upsert-"), "table"))
    assert table.current().count() == 0
    for i in range(5):
        delivery = [("L", "A", "2025-01-01", i, f"2025-02-0{i + 1}T00:00:00"), (f"L{i}", "A", "2025-01-01", i), ("tie", "A", "2025-01-01", i)]
        table.merge(usage_rows(spark, delivery))
    got = dict(rows_of(table.current(), ["log_id", "compute_credits_consumed"]))
    assert got == {"L": Decimal("4.00"), "tie": Decimal("0.00"), **{f"L{i}": Decimal(f"{i}.00") for i in range(5)}}
