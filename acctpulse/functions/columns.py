"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Rounding is done in explicit forms so that results do not depend on how an engine
breaks ties: ``r2(x) = floor(100 x + 0.5) / 100`` on doubles, and integer arithmetic
in hundredths where a sum of rounded scores is rounded again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import HealthConfig


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(x: str | Column) -> Column:
    """Round half up to two places: floor(100 x + 0.5) / 100, as a double."""
    return (F.floor(col(x) * 100.0 + 0.5) / 100.0).cast("double")


def r1(x: str | Column) -> Column:
    """Round half up to one place: floor(10 x + 0.5) / 10, as a double."""
    return (F.floor(col(x) * 10.0 + 0.5) / 10.0).cast("double")


def as_double(x: str | Column) -> Column:
    return col(x).cast("double")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as doubles; NULL when den is 0 or NULL."""
    d = as_double(den)
    return F.when(d != 0.0, as_double(num) / d)


def hundredths(score: str | Column) -> Column:
    """A two-place score as an exact integer count of hundredths."""
    return F.round(col(score) * 100.0).cast("long")


def score_decimal(score: str | Column) -> Column:
    """A two-place score as DECIMAL(18,2), for exact weighted sums; refunds can push scores far below 0."""
    return col(score).cast("decimal(18,2)")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def day_bit(d: str | Column) -> Column:
    """A long with the bit of the date's day of month set; ``bit_or`` collects the days of a month."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(col(d)) - 1)


def days_in_month(m: str | Column) -> Column:
    return F.dayofmonth(F.last_day(col(m)))


def in_period(d: str | Column, cfg: HealthConfig) -> Column:
    return col(d).between(F.lit(cfg.period_start), F.lit(cfg.period_end))


def month_index(m: str | Column, cfg: HealthConfig) -> Column:
    """0-based index of a month start within the period."""
    return F.months_between(col(m), F.lit(cfg.first_month)).cast("int")


def day_index(d: str | Column, cfg: HealthConfig) -> Column:
    """0-based day number within the period."""
    return F.datediff(col(d), F.lit(cfg.period_start))


def trend_band(ratio: str | Column, cfg: HealthConfig, undefined: float | None = None) -> Column:
    """Band a trend ratio: strictly above each cut-off gives that band's score.

    A NULL ratio gives the lowest band, or ``undefined`` when given.
    """
    r = col(ratio)
    c = cfg.trend_cutoffs
    b = cfg.trend_bands
    expr = (
        F.when(r > c[0], F.lit(b[0]))
        .when(r > c[1], F.lit(b[1]))
        .when(r > c[2], F.lit(b[2]))
        .when(r > c[3], F.lit(b[3]))
        .otherwise(F.lit(b[4]))
    )
    if undefined is not None:
        expr = F.when(r.isNull(), F.lit(float(undefined))).otherwise(expr)
    return expr.cast("double")


def halve_if(flag: str | Column, score: str | Column, cfg: HealthConfig) -> Column:
    """The anomaly penalty: score x multiplier (r2) when the flag is true."""
    s = col(score)
    return F.when(col(flag) == F.lit(True), r2(s * cfg.anomaly_multiplier)).otherwise(s)


def colour_value(colour: str | Column, cfg: HealthConfig) -> Column:
    """Snapshot colour to points: exact 'Green' and 'Yellow', anything else the floor."""
    c = col(colour)
    green, yellow, other = cfg.colour_values
    return (
        F.when(c == "Green", F.lit(green))
        .when(c == "Yellow", F.lit(yellow))
        .otherwise(F.lit(other))
    )


# Status labels, best first.
STATUS_LABELS = ("Healthy", "Monitor", "At Risk", "Critical", "Churning")


def status_from_weighted(weighted_e4: str | Column, cfg: HealthConfig) -> Column:
    """Health status from the weighted sum held exactly in units of 1e-4."""
    w = col(weighted_e4)
    cut = [int(round(c * 10000)) for c in cfg.status_cutoffs]
    return (
        F.when(w >= cut[0], F.lit(STATUS_LABELS[0]))
        .when(w >= cut[1], F.lit(STATUS_LABELS[1]))
        .when(w >= cut[2], F.lit(STATUS_LABELS[2]))
        .when(w >= cut[3], F.lit(STATUS_LABELS[3]))
        .otherwise(F.lit(STATUS_LABELS[4]))
    )


def regression_slope(n, sx, sy, sxy, sxx) -> Column:
    """Least-squares slope from exact sums: (n Sxy - Sx Sy) / (n Sxx - Sx^2).

    The numerator and denominator are formed exactly in decimals and only the final
    division is done in doubles, so a flat series gives exactly 0. The denominator is
    not formed in 64-bit integers: for a row-level fit of an account with billions of
    rows, n Sxx exceeds the long range. NULL when the denominator is 0.
    """
    num = col(n).cast("decimal(20,0)") * col(sxy) - col(sx).cast("decimal(20,0)") * col(sy)
    wide = "decimal(38,0)"
    den = col(n).cast(wide) * col(sxx).cast(wide) - col(sx).cast(wide) * col(sx).cast(wide)
    return F.when(den != 0, num.cast("double") / den.cast("double"))
