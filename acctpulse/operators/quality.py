"""Input checks, the quarantine of offending rows, the status report and the gate.

The row-level checks return offending rows (an empty result is a pass). The report
does not re-run them row by row: it summarises usage once per ``(account_id, date)``
(partial aggregation collapses a hot account before any shuffle) and counts from that
summary, so the gate costs one aggregation of the fact table plus small joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import in_period

ORPHANS = "orphaned_usage_check"
OVERLAP = "overlapping_contracts_check"
NEGATIVE = "negative_consumption_check"
FUTURE = "future_usage_check"
OUTSIDE = "contract_date_usage_check"
NULL_KEYS = "null_account_id_check"

# Report order of the six checks.
CHECK_ORDER = (ORPHANS, OVERLAP, NEGATIVE, FUTURE, OUTSIDE, NULL_KEYS)

OVERLAP_REASON = "later contract starts after the period start but is not larger than the contract before it"

USAGE_COLUMNS = ["log_id", "account_id", "date", "compute_credits_consumed"]


def _known(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id").where(F.col("account_id").isNotNull())


def dq_orphaned_usage(usage: DataFrame, accounts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Usage rows (any date) whose non-NULL account id matches no account exactly."""
    return (
        usage.where(F.col("account_id").isNotNull())
        .join(_known(accounts), "account_id", "left_anti")
        .select(
            F.lit(ORPHANS).alias("test_name"),
            *USAGE_COLUMNS,
            F.col("account_id").startswith(cfg.tolerated_orphan_prefix).alias("tolerated"),
        )
    )


def _live_contracts(contracts: DataFrame, cfg: HealthConfig) -> DataFrame:
    """Contracts still running at or after the period start, with an account."""
    return contracts.where(
        F.col("account_id").isNotNull() & (F.col("end_date") >= F.lit(cfg.period_start))
    )


def _ordered(contracts: DataFrame, cfg: HealthConfig) -> DataFrame:
    order = Window.partitionBy("account_id").orderBy("start_date", "annual_commit_dollars", "contract_id")
    whole = Window.partitionBy("account_id")
    return (
        _live_contracts(contracts, cfg)
        .withColumn("_n", F.count(F.lit(1)).over(whole))
        .where(F.col("_n") > 1)
        .withColumn("_rn", F.row_number().over(order))
        .withColumn("_prev_arr", F.lag("annual_commit_dollars").over(order))
        .withColumn("_first_arr", F.first("annual_commit_dollars").over(order))
    )


def dq_overlapping_contracts(contracts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Later contracts starting after the period start that are not larger than the
    contract just before them. Date overlap itself is not tested."""
    o = _ordered(contracts, cfg)
    return o.where(
        (F.col("_rn") > 1)
        & (F.col("start_date") > F.lit(cfg.period_start))
        & (F.col("annual_commit_dollars") <= F.col("_prev_arr"))
    ).select(
        F.lit(OVERLAP).alias("test_name"),
        "account_id",
        "contract_id",
        "start_date",
        "annual_commit_dollars",
        F.col("_prev_arr").cast("decimal(18,2)").alias("prior_contract_arr"),
        F.lit(OVERLAP_REASON).alias("failure_reason"),
    )


def _legitimacy(contracts: DataFrame, cfg: HealthConfig) -> DataFrame:
    o = _ordered(contracts, cfg)
    grows = (F.col("start_date") > F.lit(cfg.period_start)) & (
        F.col("annual_commit_dollars") > F.col("_first_arr")
    )
    return o.withColumn("_legit", F.max(grows).over(Window.partitionBy("account_id")))


def dq_expansion_legitimacy(contracts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """All live contracts of multi-contract accounts with no later contract that starts
    after the period start and exceeds the first contract's ARR."""
    return _legitimacy(contracts, cfg).where(~F.col("_legit")).select(
        F.lit(OVERLAP).alias("test_name"),
        "contract_id",
        "account_id",
        "start_date",
        "end_date",
        "annual_commit_dollars",
        "included_monthly_compute_credits",
    )


def dq_negative_consumption(usage: DataFrame) -> DataFrame:
    """Usage rows with credits below 0, any date or account."""
    return usage.where(F.col("compute_credits_consumed") < 0).select(
        F.lit(NEGATIVE).alias("test_name"), *USAGE_COLUMNS
    )


def dq_future_usage(usage: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Usage rows dated after the period end, any account."""
    return usage.where(F.col("date") > F.lit(cfg.period_end)).select(
        F.lit(FUTURE).alias("test_name"), *USAGE_COLUMNS
    )


def contract_bounds(contracts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Earliest start and latest end per account over its live contracts."""
    return (
        _live_contracts(contracts, cfg)
        .groupBy("account_id")
        .agg(F.min("start_date").alias("earliest_start"), F.max("end_date").alias("latest_end"))
    )


def _outside_reason() -> F.Column:
    return (
        F.when(F.col("earliest_start").isNull(), F.lit("no contract"))
        .when(F.col("date") < F.col("earliest_start"), F.lit("before start"))
        .when(F.col("date") > F.col("latest_end"), F.lit("after end"))
    )


def dq_usage_outside_contract(usage: DataFrame, contracts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """In-period usage before the account's earliest contract start, after its latest
    end, or with no live contract (NULL and unknown accounts included)."""
    return (
        usage.where(in_period("date", cfg))
        .join(contract_bounds(contracts, cfg), "account_id", "left")
        .withColumn("failure_reason", _outside_reason())
        .where(F.col("failure_reason").isNotNull())
        .select(
            F.lit(OUTSIDE).alias("test_name"),
            *USAGE_COLUMNS,
            "earliest_start",
            "latest_end",
            "failure_reason",
        )
    )


def dq_null_keys(
    usage: DataFrame, accounts: DataFrame, contracts: DataFrame, health: DataFrame
) -> DataFrame:
    """Rows with a NULL account id in the four account-keyed sources, tagged by table."""
    null = F.col("account_id").isNull()
    s = F.lit(None).cast("string")
    usage_part = usage.where(null).select(
        F.lit("usage_logs").alias("source_table"), "log_id", s.alias("contract_id"), "date"
    )
    return _null_key_rows(usage_part.unionByName(_null_keys_outside_usage(accounts, contracts, health)))


def _null_keys_outside_usage(accounts: DataFrame, contracts: DataFrame, health: DataFrame) -> DataFrame:
    null = F.col("account_id").isNull()
    s, d = F.lit(None).cast("string"), F.lit(None).cast("date")
    parts = [
        accounts.where(null).select(F.lit("accounts").alias("source_table"), s.alias("log_id"), s.alias("contract_id"), d.alias("date")),
        contracts.where(null).select(F.lit("contracts").alias("source_table"), s.alias("log_id"), "contract_id", d.alias("date")),
        health.where(null).select(F.lit("health_snapshots").alias("source_table"), s.alias("log_id"), s.alias("contract_id"), "date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_key_rows(rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(NULL_KEYS).alias("test_name"), "*")


QUARANTINE_COLUMNS = [
    ("dq_test", "string"),
    ("source_table", "string"),
    ("log_id", "string"),
    ("account_id", "string"),
    ("date", "date"),
    ("compute_credits_consumed", "decimal(18,2)"),
    ("contract_id", "string"),
    ("start_date", "date"),
    ("end_date", "date"),
    ("annual_commit_dollars", "decimal(18,2)"),
    ("included_monthly_compute_credits", "bigint"),
]


def dq_quarantine(*violations: DataFrame) -> DataFrame:
    """Stack offending rows of different shapes, tagged ``dq_test`` by their check.

    Columns a check does not carry are NULL; a row failing two checks appears twice.
    """
    parts = []
    for v in violations:
        cols = set(v.columns)
        parts.append(
            v.select(
                *[
                    (F.col("test_name") if name == "dq_test" else F.col(name) if name in cols else F.lit(None))
                    .cast(dtype)
                    .alias(name)
                    for name, dtype in QUARANTINE_COLUMNS
                ]
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_all(
    usage: DataFrame,
    accounts: DataFrame,
    contracts: DataFrame,
    health: DataFrame,
    cfg: HealthConfig = DEFAULT,
) -> DataFrame:
    """Every offending row of the six checks, tolerated orphans included, uncapped.

    The five usage checks are evaluated in one pass over usage: each row is joined
    once to a per-account lookup (known id, live contract bounds), tagged with every
    check it fails, and exploded, so a row failing two checks appears twice. The
    contract check and the NULL keys of the small tables are added to it.
    """
    null_keys = F.col("test_name") == F.lit(NULL_KEYS)
    usage_rows = usage_violations(usage, accounts, contracts, cfg).select(
        "test_name",
        F.when(null_keys, F.lit("usage_logs")).alias("source_table"),
        "log_id",
        "account_id",
        "date",
        # The NULL-key check reports where a row is, not what it holds.
        F.when(~null_keys, F.col("compute_credits_consumed")).alias("compute_credits_consumed"),
    )
    return dq_quarantine(
        usage_rows,
        dq_expansion_legitimacy(contracts, cfg),
        _null_key_rows(_null_keys_outside_usage(accounts, contracts, health)),
    )


def usage_lookup(accounts: DataFrame, contracts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per account id: ``_known`` (true for an id in accounts) and the live contract
    bounds ``earliest_start`` and ``latest_end``. One row per id, built by one
    aggregation over both tables (no outer join)."""
    no_date = F.lit(None).cast("date")
    known = _known(accounts).select(
        "account_id", F.lit(True).alias("_known"), no_date.alias("earliest_start"), no_date.alias("latest_end")
    )
    live = _live_contracts(contracts, cfg).select(
        "account_id",
        F.lit(None).cast("boolean").alias("_known"),
        F.col("start_date").alias("earliest_start"),
        F.col("end_date").alias("latest_end"),
    )
    return (
        known.unionByName(live)
        .groupBy("account_id")
        .agg(
            F.max("_known").alias("_known"),
            F.min("earliest_start").alias("earliest_start"),
            F.max("latest_end").alias("latest_end"),
        )
    )


def usage_violations(
    usage: DataFrame, accounts: DataFrame, contracts: DataFrame, cfg: HealthConfig = DEFAULT
) -> DataFrame:
    """One row per usage row and usage check it fails (``test_name``), from one scan."""
    acc = F.col("account_id")
    failed = F.array(
        F.when(acc.isNotNull() & F.col("_known").isNull(), F.lit(ORPHANS)),
        F.when(F.col("compute_credits_consumed") < 0, F.lit(NEGATIVE)),
        F.when(F.col("date") > F.lit(cfg.period_end), F.lit(FUTURE)),
        F.when(in_period("date", cfg) & _outside_reason().isNotNull(), F.lit(OUTSIDE)),
        F.when(acc.isNull(), F.lit(NULL_KEYS)),
    )
    return (
        usage.join(usage_lookup(accounts, contracts, cfg), "account_id", "left")
        .select(*USAGE_COLUMNS, F.explode(F.array_compact(failed)).alias("test_name"))
    )


def _report_row(test: str, status: F.Column, count: F.Column, detail: F.Column, order: int) -> list:
    return [
        F.lit(order).alias("_order"),
        F.lit(test).alias("test"),
        status.alias("status"),
        count.cast("long").alias("count"),
        detail.alias("detail"),
    ]


def dq_report(
    usage: DataFrame,
    accounts: DataFrame,
    contracts: DataFrame,
    health: DataFrame,
    cfg: HealthConfig = DEFAULT,
) -> DataFrame:
    """One row per check: ``test, status, count, detail`` in the standard order.

    Severity: orphans FLAGGED when all are tolerated, else FAIL; illegitimate
    contract overlap FAIL; negative credits FAIL; future rows FLAGGED up to the
    tolerance, FAIL above; usage outside contracts FLAGGED; NULL keys FAIL.
    """
    # One pass over usage: row counts per (account_id, date).
    summary = usage.groupBy("account_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("compute_credits_consumed") < 0).alias("neg"),
    )
    s = F.col("rows")

    # Every usage figure comes from one aggregate over the per-day summary joined
    # once to the per-account lookup. The figures travel as one struct so that column
    # pruning cannot give each report row its own, narrower copy of the aggregate:
    # every row then reads the same plan, and usage is scanned and shuffled once.
    has_id = F.col("account_id").isNotNull()
    orphan = has_id & F.col("_known").isNull()

    def total(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, s)), F.lit(0))

    figures = (
        summary.join(usage_lookup(accounts, contracts, cfg), "account_id", "left")
        .agg(
            F.struct(
                total(orphan).alias("n"),
                total(orphan & ~F.col("account_id").startswith(cfg.tolerated_orphan_prefix)).alias("unexpected"),
                F.coalesce(F.sum("neg"), F.lit(0)).alias("neg"),
                total(F.col("date") > F.lit(cfg.period_end)).alias("future"),
                total(~has_id).alias("null_usage"),
                total(in_period("date", cfg) & _outside_reason().isNotNull()).alias("outside"),
            ).alias("f")
        )
        .select("f.*")
    )
    orphans = F.struct(
        *_report_row(
            ORPHANS,
            F.when(F.col("n") == 0, "PASS").when(F.col("unexpected") == 0, "FLAGGED").otherwise("FAIL"),
            F.when(F.col("unexpected") > 0, F.col("unexpected")).otherwise(F.col("n")),
            F.when(F.col("n") == 0, F.lit("no usage rows with an unknown account"))
            .when(
                F.col("unexpected") == 0,
                F.format_string(
                    "%d rows of accounts with the tolerated test prefix %s; excluded from scoring",
                    F.col("n"),
                    F.lit(cfg.tolerated_orphan_prefix),
                ),
            )
            .otherwise(
                F.format_string("%d usage rows with an unexpected unknown account", F.col("unexpected"))
            ),
            0,
        )
    )

    legit = _legitimacy(contracts, cfg).groupBy("account_id").agg(F.max("_legit").alias("_legit"))
    overlap = legit.agg(
        F.count(F.lit(1)).alias("multi"), F.count_if(~F.col("_legit")).alias("bad")
    ).select(
        *_report_row(
            OVERLAP,
            F.when(F.col("bad") == 0, "PASS").otherwise("FAIL"),
            F.when(F.col("bad") == 0, F.col("multi")).otherwise(F.col("bad")),
            F.when(
                F.col("bad") == 0,
                F.format_string(
                    "%d accounts with several contracts, all legitimate expansions", F.col("multi")
                ),
            ).otherwise(
                F.format_string(
                    "%d accounts with several contracts and no larger later contract", F.col("bad")
                )
            ),
            1,
        )
    )

    negative = F.struct(
        *_report_row(
            NEGATIVE,
            F.when(F.col("neg") == 0, "PASS").otherwise("FAIL"),
            F.col("neg"),
            F.format_string("%d usage rows with negative credits", F.col("neg")),
            2,
        )
    )
    tol = cfg.tolerated_future_rows
    future = F.struct(
        *_report_row(
            FUTURE,
            F.when(F.col("future") == 0, "PASS").when(F.col("future") <= tol, "FLAGGED").otherwise("FAIL"),
            F.col("future"),
            F.format_string(
                "%d usage rows dated after %s (tolerated up to %d)",
                F.col("future"),
                F.lit(cfg.period_end.isoformat()),
                F.lit(tol),
            ),
            3,
        )
    )

    outside = F.struct(
        *_report_row(
            OUTSIDE,
            F.when(F.col("outside") == 0, "PASS").otherwise("FLAGGED"),
            F.col("outside"),
            F.format_string("%d in-period usage rows outside the account's contract dates", F.col("outside")),
            4,
        )
    )

    # NULL ids of the three small tables, as a scalar subquery added to usage's own.
    small = _null_keys_outside_usage(accounts, contracts, health).agg(F.count(F.lit(1)).cast("long"))
    n_null = F.col("null_usage") + small.scalar()
    nulls = F.struct(
        *_report_row(
            NULL_KEYS,
            F.when(n_null == 0, "PASS").otherwise("FAIL"),
            n_null,
            F.format_string("%d rows with a NULL account id across the four account-keyed sources", n_null),
            5,
        )
    )

    # All usage-based rows in one projection of the figures, so they share its plan.
    usage_rows = figures.select(F.inline(F.array(orphans, negative, future, outside, nulls)))
    out = usage_rows.unionByName(overlap)
    return out.coalesce(1).orderBy("_order").drop("_order")


def dq_gate(report: DataFrame) -> DataFrame:
    """Status counts of the report; ``safe`` exactly when nothing is FAIL."""
    st = F.col("status")
    return report.agg(
        F.count_if(st == "PASS").cast("long").alias("pass_count"),
        F.count_if(st == "FLAGGED").cast("long").alias("flagged_count"),
        F.count_if(st == "FAIL").cast("long").alias("fail_count"),
    ).withColumn("safe", F.col("fail_count") == 0)
