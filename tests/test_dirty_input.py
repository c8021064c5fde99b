"""Refunds, padded ids and reordered exports: the results are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

import frames as fr
from acctpulse.functions import score_decimal
from acctpulse.operators import staging, trend
from acctpulse.sources import export_csv, read_csv_source


@pytest.mark.parametrize("credits", [[-3, 2], [-1, -1]])
def test_features_are_defined_when_refunds_bring_a_divisor_to_zero(spark, credits):
    rows = [(f"L{i}", "A", f"2025-0{i + 1}-01", c) for i, c in enumerate(credits)]
    from acctpulse import HealthConfig

    cfg = HealthConfig(min_rows=1)
    usage = fr.usage(spark, rows)
    months = staging.monthly_usage(usage, fr.accounts(spark, ["A"]), cfg, row_sums=True)
    row = trend.anomaly_features(months, cfg).first()
    assert all(value is not None for value in row)


def test_a_large_refund_keeps_its_score(spark):
    score = spark.createDataFrame([(-543_210.25,)], "s double").select(score_decimal("s")).first()[0]
    assert float(score) == -543_210.25


def test_csv_keeps_blanks_and_finds_columns_by_name(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="acctpulse-test-csv-"), "reps")
    rows = [(" Mid ", "Ann ", " CSM_1", "North")]
    export_csv(spark.createDataFrame(rows, "segment string, name string, csm_id string, region string"), path)
    assert [tuple(r) for r in read_csv_source(spark, path, "csm_reps").collect()] == [(" CSM_1", "Ann ", "North", " Mid ")]
    with pytest.raises(ValueError, match="account_id"):
        read_csv_source(spark, path, "accounts")
