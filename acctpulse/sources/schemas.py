"""Declared schemas of the ten raw sources and of three dated histories.

Every column is nullable, so the quality checks can see bad rows; ids and labels are
strings, days are dates, amounts DECIMAL(18,2), credits BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "csm_reps": _schema(
        ("csm_id", T.StringType()),
        ("name", T.StringType()),
        ("region", T.StringType()),
        ("segment", T.StringType()),
    ),
    "accounts": _schema(
        ("account_id", T.StringType()),
        ("company_name", T.StringType()),
        ("industry", T.StringType()),
        ("rep_id", T.StringType()),
    ),
    "contracts": _schema(
        ("contract_id", T.StringType()),
        ("account_id", T.StringType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
        ("annual_commit_dollars", AMOUNT),
        ("included_monthly_compute_credits", T.LongType()),
    ),
    "usage_logs": _schema(
        ("log_id", T.StringType()),
        ("account_id", T.StringType()),
        ("date", T.DateType()),
        ("compute_credits_consumed", AMOUNT),
        ("ingested_at", T.TimestampType()),
    ),
    # The colour is the first column, as the snapshot feed delivers it.
    "health_snapshots": _schema(
        ("health_color", T.StringType()),
        ("account_id", T.StringType()),
        ("date", T.DateType()),
        ("compute_credits_consumed", AMOUNT),
    ),
    "entitlements": _schema(
        ("account_id", T.StringType()),
        ("product_id", T.StringType()),
    ),
    "product_usage": _schema(
        ("account_id", T.StringType()),
        ("product_id", T.StringType()),
        ("date", T.DateType()),
    ),
    "tickets": _schema(
        ("ticket_id", T.StringType()),
        ("account_id", T.StringType()),
        ("priority", T.IntegerType()),
        ("is_open", T.BooleanType()),
    ),
    "handovers": _schema(
        ("csm_id", T.StringType()),
        ("handover_date", T.DateType()),
    ),
    "renewals": _schema(
        ("account_id", T.StringType()),
        ("renewal_date", T.DateType()),
        ("renewed", T.BooleanType()),
    ),
}

SOURCE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Dated histories, which the monthly score does not need.
SCHEMAS |= {
    "account_assignments": _schema(
        ("account_id", T.StringType()),
        ("rep_id", T.StringType()),
        ("assigned_on", T.DateType()),
    ),
    "ticket_dates": _schema(
        ("ticket_id", T.StringType()),
        ("opened_on", T.DateType()),
        ("closed_on", T.DateType()),
    ),
    "product_credits": _schema(
        ("event_id", T.StringType()),
        ("account_id", T.StringType()),
        ("product_id", T.StringType()),
        ("date", T.DateType()),
        ("credits", AMOUNT),
    ),
}

# The five sources the monthly score reads.
SCORING_SOURCES: tuple[str, ...] = (
    "csm_reps",
    "accounts",
    "contracts",
    "usage_logs",
    "health_snapshots",
)
