"""How well scores foretell renewals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import hundredths, month_start
from .calibration import DAYS_AHEAD
from .scoring import DIMENSIONS

_WHOLE = "decimal(38,0)"


def renewal_predictive_power(renewals: DataFrame, scores: DataFrame) -> DataFrame:
    """For the health score and each dimension, how it ranks renewed above lost accounts.

    ``scores`` should know no usage after the month scored; the month taken lies
    ``DAYS_AHEAD`` days before the renewal. ``ranking_power`` is the share of pairs of a
    renewed and a lost account that the score ranks rightly, ties counting half.
    ``breakpoint`` is the lowest score that parts the two best. Renewals are first counted by
    score, of which there are few, so no pairs are formed. All comparisons are exact.
    """
    names = ("health", *DIMENSIONS)
    decided = renewals.where("renewed is not null").select(
        "account_id", month_start(F.date_sub("renewal_date", DAYS_AHEAD)).alias("month"), "renewed"
    )
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("score"), hundredths(f"{n}_score").alias("x")) for n in names]))
    counted = (
        decided.join(scores, ["account_id", "month"])
        .select("renewed", each.alias("s"))
        .groupBy("s.score", "s.x")
        .agg(F.count_if("renewed").cast(_WHOLE).alias("won"), F.count_if(~F.col("renewed")).cast(_WHOLE).alias("lost"))
    )
    own = Window.partitionBy("score")
    upwards = own.orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    below = lambda name: F.coalesce(F.sum(name).over(upwards), F.lit(0)).cast(_WHOLE)
    ranked = counted.select(
        "*", below("won").alias("won_below"), below("lost").alias("lost_below"),
        F.sum("won").over(own).cast(_WHOLE).alias("all_won"), F.sum("lost").over(own).cast(_WHOLE).alias("all_lost"),
    )
    x = F.col("x").cast(_WHOLE)
    apart = (F.expr("(all_won - won_below) * all_lost - (all_lost - lost_below) * all_won")).cast(_WHOLE)
    total = lambda value: F.sum(value).cast(_WHOLE)
    sums = ranked.groupBy("score").agg(
        F.max("all_won").alias("r"), F.max("all_lost").alias("l"),
        total(F.expr("won * (2 * lost_below + lost)")).alias("right"),
        total(x * F.expr("won + lost")).alias("sx"), total(x * x * F.expr("won + lost")).alias("sxx"), total(x * F.col("won")).alias("sxy"),
        F.max(F.struct(apart.alias("apart"), (-F.col("x")).alias("minus"))).alias("best"),
    )
    double = lambda text: F.expr(text).cast("double")
    both = F.expr("r > 0 and l > 0")
    spread = double("(r + l) * sxx - sx * sx")
    figures = sums.select(
        "score",
        F.col("r").cast("long").alias("renewed_count"),
        F.col("l").cast("long").alias("lost_count"),
        F.when(both, double("right") / double("2 * r * l")).alias("ranking_power"),
        F.when(both & (spread > 0), double("(r + l) * sxy - sx * r") / F.sqrt(spread) / F.sqrt(double("r * l"))).alias("correlation"),
        F.when(both, -double("best.minus") / 100.0).alias("breakpoint"),
        F.when(both, double("best.apart") / double("r * l")).alias("separation"),
    )
    every = renewals.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("score"))
    none = {"renewed_count": 0, "lost_count": 0}
    return every.join(figures, "score", "left").fillna(none)
