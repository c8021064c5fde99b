"""Spec-defined companions of the score: product deployment, ticket stability,
regional rollups, pay tiers, book handovers, usage reconciliation, the action queue,
score drivers, status transitions and renewal precision.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import hundredths, in_period, month_start, r2, safe_ratio, score_decimal
from ..functions.columns import STATUS_LABELS
from .scoring import DIMENSIONS

AMOUNT = "decimal(18,2)"


def product_deployment(entitlements: DataFrame, product_usage: DataFrame, as_of: date = date(2025, 12, 31)) -> DataFrame:
    """100 x entitled products used in the 30 days ending ``as_of`` / products entitled."""
    ent = entitlements.select("account_id", "product_id").distinct()
    used = (
        product_usage.where(F.col("date").between(F.lit(as_of - timedelta(days=29)), F.lit(as_of)))
        .select("account_id", "product_id")
        .distinct()
        .withColumn("_used", F.lit(1))
    )
    return (
        ent.join(used, ["account_id", "product_id"], "left")
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("products_purchased"),
            F.count("_used").cast("long").alias("products_used"),
        )
        .withColumn(
            "product_deployment_score",
            r2(F.col("products_used").cast("double") * 100.0 / F.col("products_purchased").cast("double")),
        )
    )


def ticket_points(priority: str) -> F.Column:
    """Weight of an open ticket; other priorities than 1 to 3 count nothing."""
    p = F.col(priority)
    return F.when(p.isin(1, 2, 3), 4 - p).otherwise(0)


def ticket_score(weighted: str, baseline: float) -> F.Column:
    """max(0, 100 - 100 x weighted tickets / baseline)."""
    if baseline is None or baseline <= 0:
        raise ValueError("baseline must be a positive number")
    return r2(F.greatest(F.lit(0.0), F.lit(100.0) - F.col(weighted).cast("double") * 100.0 / F.lit(float(baseline))))


def ticket_stability(tickets: DataFrame, baseline: float) -> DataFrame:
    """max(0, 100 - 100 x (3 P1 + 2 P2 + P3) / baseline) over open tickets per account."""
    score = ticket_score("weighted_tickets", baseline)
    open_ = F.col("is_open") == F.lit(True)
    p = F.col("priority")
    return (
        tickets.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count_if(open_ & (p == 1)).cast("long").alias("p1_open"),
            F.count_if(open_ & (p == 2)).cast("long").alias("p2_open"),
            F.count_if(open_ & (p == 3)).cast("long").alias("p3_open"),
        )
        .withColumn("weighted_tickets", (F.col("p1_open") * 3 + F.col("p2_open") * 2 + F.col("p3_open")).cast("long"))
        .withColumn("stability_score", score)
    )


def regional_weighted_score(rep_health: DataFrame) -> DataFrame:
    """Per region and month: rep scores weighted by each rep's book ARR."""
    scored = F.col("health_score").isNotNull()
    return (
        rep_health.groupBy("region", "month")
        .agg(
            F.sum(F.when(scored, score_decimal("health_score") * F.col("total_arr"))).alias("_num"),
            F.sum(F.when(scored, F.col("total_arr"))).alias("_den"),
            F.sum("total_arr").cast("decimal(18,0)").alias("total_arr"),
        )
        .select("region", "month", r2(safe_ratio("_num", "_den")).alias("health_score"), "total_arr")
    )


def payout_percent(score: str) -> F.Column:
    """Variable-pay percentage by rep score."""
    s = F.col(score)
    return F.when(s >= 80, 100).when(s >= 65, 85).when(s >= 50, 70).when(s.isNotNull(), 50).cast("int")


def payout_tier(rep_health: DataFrame) -> DataFrame:
    """Variable-pay percentage by rep score, and whether an improvement plan applies."""
    pct = payout_percent("health_score")
    return rep_health.select(
        "csm_id",
        "month",
        "health_score",
        pct.alias("payout_pct"),
        (pct == 50).alias("improvement_plan"),
    )


def inherited_book_delta(handovers: DataFrame, rep_health: DataFrame, days: int = 180) -> DataFrame:
    """For each handover, last minus first monthly rep score within the months from the
    handover's month to ``days`` after it. Equi-join on the rep, then a range filter."""
    rh = rep_health.where(F.col("health_score").isNotNull()).select("csm_id", "month", "health_score")
    return (
        handovers.select("csm_id", "handover_date")
        .join(rh, "csm_id", "inner")
        .where(
            (F.col("month") >= month_start("handover_date"))
            & (F.col("month") <= F.date_add("handover_date", days))
        )
        .groupBy("csm_id", "handover_date")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.min_by("health_score", "month").alias("first_score"),
            F.max_by("health_score", "month").alias("last_score"),
        )
        .withColumn("score_delta", r2(F.col("last_score") - F.col("first_score")))
    )


def reconcile_usage(
    health: DataFrame, usage: DataFrame, cfg: HealthConfig = DEFAULT, tolerance: float = 0.02
) -> DataFrame:
    """Snapshot credits against logged credits on the snapshot dates, per account-month.

    Snapshots and usage meet in one aggregation by account and day, which then keeps the days
    with a snapshot.
    """
    none = F.lit(None).cast(AMOUNT)
    credits = F.col("compute_credits_consumed").cast(AMOUNT)
    kept = F.col("account_id").isNotNull() & in_period("date", cfg)
    snaps = health.where(kept).select("account_id", "date", credits.alias("_snap"), none.alias("_log"), F.lit(1).alias("_seen"))
    logs = usage.where(kept).select("account_id", "date", none.alias("_snap"), credits.alias("_log"), F.lit(0).alias("_seen"))
    days = snaps.unionByName(logs).groupBy("account_id", "date").agg(
        F.sum("_snap").alias("_snap"), F.sum("_log").alias("_log"), F.max("_seen").alias("_seen")
    )
    months = days.where("_seen = 1").groupBy("account_id", month_start("date").alias("month_start")).agg(
        F.sum("_snap").cast(AMOUNT).alias("snapshot_credits"),
        F.coalesce(F.sum("_log"), F.lit(0)).cast(AMOUNT).alias("logged_credits"),
    )
    diff = safe_ratio(F.abs(F.col("snapshot_credits") - F.col("logged_credits")), "logged_credits")
    return (
        months.withColumn("diff_ratio", diff)
        .withColumn(
            "passed",
            F.coalesce(F.col("diff_ratio") < F.lit(tolerance), F.lit(False))
            | ((F.col("snapshot_credits") == 0) & (F.col("logged_credits") == 0)),
        )
        .select("account_id", "month_start", "snapshot_credits", "logged_credits", "diff_ratio", "passed")
    )


# Renewal risk and recommended action per status (spec table of status actions).
STATUS_ACTIONS = {
    "Healthy": ("Low", "Maintain cadence. Identify expansion signals."),
    "Monitor": ("Moderate", "Diagnose lagging dimension. 30-day check-in."),
    "At Risk": ("High", "Escalate to CSM manager. 60-day recovery plan."),
    "Critical": ("Very High", "Executive sponsor engagement. 2-week intervention."),
    "Churning": ("Imminent", "Immediate escalation to VP CS. Contract review."),
}


def _lookup(column: str, index: int) -> F.Column:
    expr = None
    for status, values in STATUS_ACTIONS.items():
        cond = F.col(column) == F.lit(status)
        expr = F.when(cond, F.lit(values[index])) if expr is None else expr.when(cond, F.lit(values[index]))
    return expr


def action_queue(ahm: DataFrame, month: date | None = None, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Accounts below Healthy in one month, worst first, with renewal risk, the action
    for their status and their weakest dimension (ties to the earlier dimension)."""
    m = month or cfg.last_month
    lowest = F.least(*[F.col(f"{d}_score") for d in DIMENSIONS])
    weakest = None
    for d in DIMENSIONS:
        cond = F.col(f"{d}_score") == lowest
        weakest = F.when(cond, F.lit(d)) if weakest is None else weakest.when(cond, F.lit(d))
    return (
        ahm.where((F.col("month") == F.lit(m)) & (F.col("health_status") != "Healthy"))
        .select(
            "account_id",
            "health_score",
            "health_status",
            _lookup("health_status", 0).alias("renewal_risk"),
            _lookup("health_status", 1).alias("action"),
            weakest.alias("weakest_dimension"),
        )
        .orderBy("health_score", "account_id")
    )


def account_score_drivers(ahm: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per account-month below Healthy, what each dimension costs the score.

    ``points_short`` is the weighted contribution a dimension falls short of its
    maximum, weight x (100 - score) / 100, rounded half up to two places from exact
    integers; ``rank`` 1 is the largest shortfall, ties going to the earlier
    dimension. These are the figures an account narrative or a review call starts
    from. Each row becomes five by sorting an array of five structs and exploding it,
    so the operator adds no shuffle to the scoring plan.
    """
    items = [
        F.struct(
            (-(F.lit(w).cast("long") * (F.lit(10000).cast("long") - hundredths(f"{d}_score")))).alias("_key"),
            F.lit(i).alias("_order"),
            F.lit(d).alias("dimension"),
            F.col(f"{d}_score").alias("score"),
            F.lit(w).alias("weight_pct"),
        )
        for i, (w, d) in enumerate(zip(cfg.weights_pct, DIMENSIONS))
    ]
    exploded = ahm.where(F.col("health_status") != F.lit(STATUS_LABELS[0])).select(
        "account_id",
        "month",
        "health_score",
        "health_status",
        F.posexplode(F.array_sort(F.array(*items))).alias("_pos", "_d"),
    )
    short_e4 = -F.col("_d._key")
    return exploded.select(
        "account_id",
        "month",
        "health_score",
        "health_status",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_d.dimension").alias("dimension"),
        F.col("_d.score").alias("score"),
        F.col("_d.weight_pct").alias("weight_pct"),
        (F.floor((short_e4 + 50).cast("double") / 100.0).cast("double") / 100.0).alias("points_short"),
    )


def status_transitions(ahm: DataFrame) -> DataFrame:
    """Status changes between an account's consecutive calendar months."""
    w = Window.partitionBy("account_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    return (
        ahm.select(
            "account_id",
            "month",
            "health_status",
            "health_score",
            prev_month.alias("_pm"),
            F.lag("health_status").over(w).alias("from_status"),
            F.lag("health_score").over(w).alias("_ps"),
        )
        .where(
            (F.col("_pm") == F.add_months("month", -1)) & (F.col("from_status") != F.col("health_status"))
        )
        .select(
            "account_id",
            "month",
            "from_status",
            F.col("health_status").alias("to_status"),
            r2(F.col("health_score") - F.col("_ps")).alias("score_change"),
        )
    )


def renewal_precision(renewals: DataFrame, ahm: DataFrame, threshold: float = 80.0, target: float = 0.70) -> DataFrame:
    """Share renewed among renewals whose account scored >= ``threshold`` in the month
    containing renewal_date - 90 days."""
    r = renewals.where(F.col("renewed").isNotNull()).select(
        "account_id", "renewed", month_start(F.date_sub("renewal_date", 90)).alias("month")
    )
    healthy = ahm.where(F.col("health_score") >= F.lit(threshold)).select("account_id", "month")
    j = r.join(healthy, ["account_id", "month"], "inner")
    return j.agg(
        F.count(F.lit(1)).cast("long").alias("healthy_renewals"),
        F.count_if(F.col("renewed")).cast("long").alias("renewed_count"),
    ).select(
        "healthy_renewals",
        "renewed_count",
        safe_ratio("renewed_count", "healthy_renewals").alias("renewal_precision"),
        (safe_ratio("renewed_count", "healthy_renewals") >= F.lit(target)).alias("target_met"),
    )
