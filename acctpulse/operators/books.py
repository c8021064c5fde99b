"""Who owned which account when, and what changes of the book did to a rep's score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import r2, safe_ratio, score_decimal


def month_end_owners(assignments: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """The owner of each account on the last day of every month of the period and of the
    month before it.

    An owner stays until the account's next assignment, so each assignment covers a run of
    month ends and no range join is needed. Months without an owner give no row.
    """
    each = assignments.where(F.col("account_id").isNotNull() & F.col("assigned_on").isNotNull())
    each = each.groupBy("account_id", "assigned_on").agg(F.max("rep_id").alias("rep_id"))
    following = F.lead("assigned_on").over(Window.partitionBy("account_id").orderBy("assigned_on"))
    first = F.greatest(F.trunc("assigned_on", "month"), F.add_months(F.lit(cfg.first_month), -1))
    last = F.least(F.coalesce(F.add_months(F.trunc(following, "month"), -1), F.lit(cfg.last_month)), F.lit(cfg.last_month))
    runs = each.select("account_id", "rep_id", first.alias("first"), last.alias("last"))
    months = F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    return runs.where("rep_id is not null and first <= last").select("account_id", "rep_id", months)


def rep_book_history(assignments: DataFrame, scores: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Accounts gained and lost per rep and month, and the score change split in two.

    ``kept_change`` compares the accounts that were in the book and scored in both months;
    the rest of ``score_change`` is ``book_change``. ``scores`` is account_health_monthly
    with ``current_arr``; means are weighted by it and rounded before they are subtracted.
    """
    arr = F.col("current_arr")
    figures = scores.select("account_id", "month", (score_decimal("health_score") * arr).alias("points"), arr.alias("arr"))
    owned = month_end_owners(assignments, cfg).join(figures, ["account_id", "month"], "left")
    side = lambda df, name: df.select("account_id", "month", F.struct("rep_id", "points", "arr").alias(name))
    before = side(owned, "old").withColumn("month", F.add_months("month", 1))
    both = side(owned, "new").join(before, ["account_id", "month"], "full").where(
        F.col("month").between(F.lit(cfg.first_month), F.lit(cfg.last_month))
    )
    kept = F.coalesce(F.col("new.rep_id") == F.col("old.rep_id"), F.lit(False))
    scored = kept & F.col("new.arr").isNotNull() & F.col("old.arr").isNotNull()
    # One row for the rep who has the account now, another for one who just lost it.
    now = F.struct(F.col("new.rep_id").alias("csm_id"), F.lit(True).alias("has"), F.col("new"), F.when(kept, F.col("old")).alias("old"))
    lost = F.struct(F.col("old.rep_id").alias("csm_id"), F.lit(False).alias("has"), F.lit(None).cast("struct<rep_id:string,points:decimal(37,4),arr:decimal(18,2)>").alias("new"), F.col("old"))
    rows = both.select("month", kept.alias("kept"), scored.alias("scored"), F.explode(F.array(now, F.when(~kept, lost))).alias("r"))
    rows = rows.where("r.csm_id is not null").select("month", "kept", "scored", "r.*")
    mean = lambda points, total: r2(safe_ratio(points, total))
    sums = rows.groupBy("csm_id", "month").agg(
        F.count_if("has").alias("book_accounts"),
        F.count_if(F.col("has") & ~F.col("kept")).alias("accounts_gained"),
        F.count_if(~F.col("has")).alias("accounts_lost"),
        mean(F.sum("new.points"), F.sum("new.arr")).alias("health_score"),
        mean(F.sum("old.points"), F.sum("old.arr")).alias("_before"),
        mean(F.sum(F.when(F.col("scored"), F.col("new.points"))), F.sum(F.when(F.col("scored"), F.col("new.arr")))).alias("_kept"),
        mean(F.sum(F.when(F.col("scored"), F.col("old.points"))), F.sum(F.when(F.col("scored"), F.col("old.arr")))).alias("_kept_before"),
    )
    changes = sums.withColumns({
        "score_change": r2(F.col("health_score") - F.col("_before")),
        "kept_change": r2(F.col("_kept") - F.col("_kept_before")),
    })
    return changes.withColumn("book_change", r2(F.col("score_change") - F.col("kept_change"))).drop("_before", "_kept", "_kept_before")
