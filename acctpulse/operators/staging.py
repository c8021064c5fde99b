"""Staging: the contract spine and monthly usage.

Scale notes. ``usage_logs`` is the fact table and may hold one account with a third
of all rows. Operators that need monthly figures aggregate it straight to one row per
account and month (``monthly_usage``), the few that need days to one per account and day
(``daily_usage``). Spark's partial aggregation collapses the hot account to at most one
row per month or day and map task before the shuffle, and the join with ``accounts``
then sees a bounded number of rows per key. Only ``clean_usage`` keeps row-level output and joins rows to accounts; there the
adaptive skew-join split handles the hot key.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import day_bit, day_index, in_period, month_start

AMOUNT = "decimal(18,2)"


def contract_months(contracts: DataFrame, cfg: HealthConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per contract row and period month it overlaps by at least one day.

    A contract ending before it starts, or lying wholly outside the period, yields no
    rows. The months are generated per contract (explode of a month sequence), so no
    interval join is planned. ``keep`` names further contract columns to keep.
    """
    lo = F.greatest(month_start("start_date"), F.lit(cfg.first_month))
    hi = F.least(month_start("end_date"), F.lit(cfg.last_month))
    return (
        contracts.where(
            (F.col("end_date") >= F.col("start_date"))
            & (F.col("start_date") <= F.lit(cfg.period_end))
            & (F.col("end_date") >= F.lit(cfg.period_start))
        )
        .withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .where(F.col("_lo") <= F.col("_hi"))
        .select(
            "contract_id",
            "account_id",
            F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month_start"),
            "annual_commit_dollars",
            "included_monthly_compute_credits",
            *keep,
        )
    )


def active_contracts(months: DataFrame) -> DataFrame:
    """Per account-month: largest commit, smallest ARR, summed ARR, distinct contracts.

    Built as two aggregations (per contract, then per account-month) so the distinct
    count needs no row expansion.
    """
    per_contract = (
        months.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "month_start", "contract_id")
        .agg(
            F.max("included_monthly_compute_credits").alias("_credits"),
            F.min("annual_commit_dollars").alias("_min_arr"),
            F.sum("annual_commit_dollars").alias("_sum_arr"),
        )
    )
    return (
        per_contract.groupBy("account_id", "month_start")
        .agg(
            F.max("_credits").cast("long").alias("committed_monthly_credits"),
            F.min("_min_arr").cast(AMOUNT).alias("original_arr"),
            F.sum("_sum_arr").cast(AMOUNT).alias("current_arr"),
            F.count(F.lit(1)).cast("long").alias("contract_count"),
        )
        .withColumn("has_expansion", F.col("contract_count") > 1)
    )


def clean_usage(usage: DataFrame, accounts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """In-period usage rows of known accounts (exact id match), tagged with their month.

    Negative, zero, out-of-contract and repeated rows stay as they are.
    """
    known = accounts.select("account_id").where(F.col("account_id").isNotNull())
    return (
        usage.where(in_period("date", cfg))
        .join(known, "account_id", "left_semi")
        .select(
            "log_id",
            "account_id",
            "date",
            "compute_credits_consumed",
            month_start("date").alias("month_start"),
        )
    )


def _of_known_accounts(totals: DataFrame, accounts: DataFrame) -> DataFrame:
    # An inner join with the distinct ids keeps the lookup after the aggregation;
    # Catalyst would push a semi join below it, onto the raw rows.
    known = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    return totals.join(known, "account_id", "inner")


def monthly_usage(
    usage: DataFrame, accounts: DataFrame, cfg: HealthConfig = DEFAULT, row_sums: bool = False
) -> DataFrame:
    """In-period usage of known accounts, one row per ``(account_id, month_start)``.

    ``credits`` is the exact sum, and ``day_mask`` has a bit for each day with usage.
    ``row_sums`` adds the number of ``rows`` and their regression sums ``sx``, ``sxx`` and
    ``sxy``, where x is a row's day in the period and y its credits.
    """
    x = day_index("date", cfg).cast("long")
    y = F.col("compute_credits_consumed")
    figures = [F.sum(y).cast(AMOUNT).alias("credits"), F.bit_or(day_bit("date")).alias("day_mask")]
    # Always true. It keeps every figure in each branch of a query that reads only some of
    # them, as does the not-NULL month that joins infer on some branches, so that Spark
    # sees one and the same aggregation and runs it once.
    complete = F.col("day_mask") != 0
    if row_sums:
        figures += [
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.sum(x).alias("sx"),
            F.sum(x * x).alias("sxx"),
            F.sum(y * x.cast("decimal(5,0)")).cast("decimal(30,2)").alias("sxy"),
        ]
        complete &= (F.col("rows") > 0) & (F.col("sx") >= 0) & (F.col("sxy").isNotNull() | (F.col("sxx") >= 0))
    m = month_start("date")
    months = (
        usage.where(F.col("account_id").isNotNull() & in_period("date", cfg) & m.isNotNull())
        .groupBy("account_id", m.alias("month_start"))
        .agg(*figures)
        .where(complete)
    )
    return _of_known_accounts(months, accounts)


def daily_usage(usage: DataFrame, accounts: DataFrame | None, cfg: HealthConfig | None = DEFAULT) -> DataFrame:
    """Usage aggregated to one row per ``(account_id, date)``.

    Columns: ``credits`` (exact sum), ``rows`` (row count, repeats included) and
    ``max_credit`` (largest single row). With ``cfg`` only in-period rows are kept;
    with ``accounts`` only known account ids (the lookup runs after the
    aggregation, so a hot account reaches it as one row per day).
    """
    src = usage.where(F.col("account_id").isNotNull() & month_start("date").isNotNull())
    if cfg is not None:
        src = src.where(in_period("date", cfg))
    daily = src.groupBy("account_id", "date").agg(
        F.sum("compute_credits_consumed").cast(AMOUNT).alias("credits"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.max("compute_credits_consumed").alias("max_credit"),
    )
    return daily if accounts is None else _of_known_accounts(daily, accounts)


def span_starts(cfg: HealthConfig = DEFAULT) -> list[date]:
    """First days of the spans that the months and the trailing windows cut the period into.

    A span lies within one month, and each trailing window holds all of it or nothing.
    """
    ends = [date(y, m, monthrange(y, m)[1]) for y, m in _months_of(cfg)]
    starts = {cfg.period_start, *(end.replace(day=1) for end in ends)}
    starts |= {end - timedelta(days=cfg.trailing_days - 1) for end in ends}
    return sorted(s for s in starts if cfg.period_start <= s <= cfg.period_end)


def _months_of(cfg: HealthConfig) -> list[tuple[int, int]]:
    first, last = (d.year * 12 + d.month - 1 for d in (cfg.period_start, cfg.period_end))
    return [(m // 12, m % 12 + 1) for m in range(first, last + 1)]


def span_usage(usage: DataFrame, accounts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """In-period usage of known accounts, one row per account and span of :func:`span_starts`.

    ``credits`` is the exact sum, ``day_mask`` has a bit for each day with usage, and ``sxy``
    sums the credits times their day in the period. Days sum up to a span within each task, so
    an account costs some twenty rows instead of one for every day.
    """
    # The latest start up to the day; greatest skips the later ones, which are NULL.
    starts = [F.when(F.col("date") >= F.lit(s), F.lit(s)) for s in span_starts(cfg)]
    y = F.col("compute_credits_consumed")
    spans = (
        usage.where(F.col("account_id").isNotNull() & in_period("date", cfg))
        .groupBy("account_id", (F.greatest(*starts) if len(starts) > 1 else starts[0]).alias("span_start"))
        .agg(
            F.sum(y).cast(AMOUNT).alias("credits"),
            F.bit_or(day_bit("date")).alias("day_mask"),
            F.sum(y * day_index("date", cfg).cast("decimal(5,0)")).cast("decimal(30,2)").alias("sxy"),
        )
        # Always true. It keeps every figure in each branch of a query that reads only some of
        # them, as do the not-NULL start and month that Spark infers on some branches, so that
        # it sees one and the same aggregation and runs it once.
        .where((F.col("day_mask") != 0) & (F.col("sxy").isNotNull() | (F.col("day_mask") > 0)))
        .where(F.col("span_start").isNotNull() & month_start("span_start").isNotNull())
    )
    return _of_known_accounts(spans, accounts)


def monthly_consumption_from_spans(spans: DataFrame) -> DataFrame:
    """The same table as :func:`monthly_consumption`, from ``span_usage``."""
    return spans.groupBy("account_id", month_start("span_start").alias("month_start")).agg(
        F.sum("credits").cast(AMOUNT).alias("actual_credits_consumed"),
        F.sum(F.bit_count("day_mask")).cast("long").alias("active_days"),
    )


def monthly_consumption_from_daily(daily: DataFrame) -> DataFrame:
    """The same table as :func:`monthly_consumption`, for queries that need days as well."""
    return daily.groupBy("account_id", month_start("date").alias("month_start")).agg(
        F.sum("credits").cast(AMOUNT).alias("actual_credits_consumed"),
        F.count(F.lit(1)).cast("long").alias("active_days"),
    )


def monthly_consumption_from_months(months: DataFrame) -> DataFrame:
    """The same table from ``monthly_usage``."""
    return months.select(
        "account_id",
        "month_start",
        F.col("credits").alias("actual_credits_consumed"),
        F.bit_count("day_mask").cast("long").alias("active_days"),
    )


def monthly_consumption(usage: DataFrame, accounts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per account-month of clean usage: exact credit total and distinct active days.

    A zero- or negative-credit row still makes its day active.
    """
    return monthly_consumption_from_months(monthly_usage(usage, accounts, cfg))


def account_month_base(active: DataFrame, monthly: DataFrame) -> DataFrame:
    """Usage on the contract spine; account-months without usage get 0 and 0."""
    m = monthly.select(
        "account_id",
        "month_start",
        F.col("actual_credits_consumed").alias("_credits"),
        F.col("active_days").alias("_days"),
    )
    return active.join(m, ["account_id", "month_start"], "left").select(
        "account_id",
        "month_start",
        "committed_monthly_credits",
        "original_arr",
        "current_arr",
        "contract_count",
        "has_expansion",
        F.coalesce("_credits", F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("actual_credits"),
        F.coalesce("_days", F.lit(0)).cast("long").alias("active_days"),
    )
